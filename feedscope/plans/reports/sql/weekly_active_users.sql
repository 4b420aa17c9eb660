WITH active AS (${active_user_days}),
fortnights AS (
    SELECT days.event_date, user_id, days.event_date - active.event_date AS ago
    FROM (SELECT DISTINCT event_date FROM active) AS days
    JOIN active ON active.event_date BETWEEN days.event_date - 13 AND days.event_date
)
SELECT event_date,
       count(*) FILTER (ago = 0) AS dau,
       count(*) FILTER (ago <= 6) AS wau,
       count(DISTINCT user_id) FILTER (ago <= 6) AS wau_distinct,
       (wau / nullif(count(*) FILTER (ago >= 6), 0) - 1) * 100 AS wtw_pct,
       (wau / nullif(count(*) FILTER (ago >= 7), 0) - 1) * 100 AS wtw_7day_pct
FROM fortnights
GROUP BY event_date
