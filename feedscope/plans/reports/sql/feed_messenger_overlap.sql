WITH readers AS (SELECT *, true AS reads FROM (${active_user_days})),
writers AS (
    SELECT DISTINCT user_id, time::DATE AS event_date, true AS writes FROM message_actions WHERE user_id IS NOT NULL
)
SELECT event_date,
       count(*) FILTER (writes IS NULL) AS feed_only,
       count(*) FILTER (reads IS NULL) AS messenger_only,
       count(*) FILTER (reads AND writes) AS both_services,
       count(*) AS app_users
FROM readers FULL JOIN writers USING (user_id, event_date)
GROUP BY event_date
