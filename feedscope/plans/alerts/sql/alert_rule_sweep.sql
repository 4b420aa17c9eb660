WITH alert_rules AS (
    SELECT *, unnest([1.5, 2, 3, 5])::DOUBLE AS a
    FROM (
        SELECT metric, unnest([5, 7, 11, 16]) AS n
        FROM unnest(['active_users_feed', 'likes', 'views', 'ctr', 'active_users_messages', 'messages']) AS m(metric)
    )
)
SELECT metric, n, a,
       count(*) FILTER (value IS NOT NULL AND up IS NOT NULL) AS judged,
       count(*) FILTER (outside_band) AS band_alerts,
       count(*) FILTER (jumped) AS jump_alerts,
       count(*) FILTER (fired) AS alerts
FROM alert_rules LEFT JOIN (${all_verdicts}) USING (metric, n, a)
GROUP BY ALL
