WITH sent AS (
    SELECT user_id, count(receiver_id) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM message_actions GROUP BY user_id
), received AS (
    SELECT receiver_id AS user_id, count(m.user_id) AS messages_received, count(DISTINCT m.user_id) AS users_received
    FROM message_actions AS m GROUP BY receiver_id
), mutual AS (
    SELECT user_id, count(*) AS mutual_contacts FROM (${mutual_links}) GROUP BY user_id
)
SELECT user_id,
       coalesce(messages_sent, 0) AS messages_sent,
       coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received,
       coalesce(users_received, 0) AS users_received,
       coalesce(mutual_contacts, 0) AS mutual_contacts
FROM sent FULL JOIN received USING (user_id) LEFT JOIN mutual USING (user_id)
WHERE user_id IS NOT NULL
