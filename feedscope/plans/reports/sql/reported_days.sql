-- Part of other statements. The fourteen days of the full report, as known when it runs.
WITH counted_feed AS (SELECT * FROM feed_actions WHERE time < TIMESTAMPTZ '2023-09-22 11:00:00+00'),
leavers AS (SELECT max(time::DATE) + 15 AS left_date FROM counted_feed WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT * REPLACE (
    coalesce(dau, 0) AS dau,
    coalesce(new_users, 0) AS new_users,
    (SELECT count(*) FROM leavers WHERE left_date = event_date) AS left_users
)
FROM (SELECT days_ago, DATE '2023-09-21' - days_ago::INT AS event_date FROM range(14) AS days(days_ago))
LEFT JOIN (${audience_days}) USING (event_date)
