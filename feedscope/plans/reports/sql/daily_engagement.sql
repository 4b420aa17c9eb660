WITH feed_days AS (
    SELECT time::DATE AS event_date,
           count(user_id) FILTER (action = 'like') AS likes,
           count(user_id) FILTER (action = 'view') AS views,
           nullif(count(DISTINCT user_id), 0) AS users
    FROM feed_actions
    GROUP BY ALL
), message_days AS (
    SELECT time::DATE AS event_date, count(receiver_id) AS messages FROM message_actions GROUP BY ALL
)
SELECT event_date, likes, views,
       likes / nullif(views, 0) * 100 AS ctr_pct,
       likes / users AS likes_per_user,
       views / users AS views_per_user,
       coalesce(messages, 0) / users AS messages_per_user
FROM feed_days
LEFT JOIN message_days USING (event_date)
WHERE event_date BETWEEN '2023-09-08' AND '2023-09-21'
