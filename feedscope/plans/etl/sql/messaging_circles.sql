WITH RECURSIVE linked AS (${mutual_links}),
reached AS (
    SELECT user_id, user_id AS origin FROM linked GROUP BY user_id HAVING user_id < min(contact)
    UNION
    SELECT contact, origin FROM reached JOIN linked USING (user_id) WHERE origin < contact
)
SELECT user_id, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size, links
FROM (SELECT user_id, min(origin) AS circle_id FROM reached GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS links FROM linked GROUP BY user_id) USING (user_id)
