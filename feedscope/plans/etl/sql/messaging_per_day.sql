-- Part of other statements. What each user sent and received on each day.
SELECT *
FROM (${sent_per_day})
FULL JOIN (
    SELECT time::DATE AS event_date, receiver_id AS user_id,
           count(m.user_id) AS messages_received,
           count(DISTINCT m.user_id) AS users_received
    FROM message_actions AS m
    WHERE receiver_id IS NOT NULL
    GROUP BY event_date, receiver_id
) USING (event_date, user_id)
