WITH active AS (${active_user_days}),
pauses AS (
    SELECT event_date, event_date - lag(event_date) OVER (PARTITION BY user_id ORDER BY event_date) AS away FROM active
), leavers AS (
    SELECT event_date + 15 AS left_date
    FROM active AS seen
    WHERE NOT EXISTS (
        SELECT * FROM active
        WHERE user_id = seen.user_id AND event_date BETWEEN seen.event_date + 1 AND seen.event_date + 15
    )
)
SELECT event_date,
       count(*) AS dau,
       count(*) FILTER (away IS NULL) AS new_users,
       count(*) FILTER (away <= 15) AS continuing_users,
       count(*) FILTER (away > 15) AS returned_users,
       (SELECT count(*) FROM leavers WHERE left_date = event_date) AS left_users
FROM pauses
GROUP BY event_date
