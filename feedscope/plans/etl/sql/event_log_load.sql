SELECT log_name, time::DATE AS event_date, status, count(*) AS row_count
FROM (
    SELECT 'feed' AS log_name, time,
           CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN post_id IS NULL THEN 'no_post'
                WHEN action IS NULL OR action NOT IN ('view', 'like') THEN 'bad_action'
                WHEN time::DATE < DATE '1970-01-02' THEN 'unset_time'
                ELSE 'ok' END AS status
    FROM feed_actions
    UNION ALL
    SELECT 'messages', time,
           CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN receiver_id IS NULL THEN 'no_receiver'
                WHEN time::DATE < DATE '1970-01-02' THEN 'unset_time'
                ELSE 'ok' END
    FROM message_actions
)
GROUP BY ALL
