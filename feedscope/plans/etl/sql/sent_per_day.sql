-- Part of other statements. What each user sent on each day.
SELECT time::DATE AS event_date, user_id,
       count(receiver_id) AS messages_sent,
       count(DISTINCT receiver_id) AS users_sent
FROM message_actions
WHERE user_id IS NOT NULL
GROUP BY ALL
