-- Part of other statements. Quartiles and jump of the relation `buckets`, with a series for each `segment`.
WITH series AS (
    SELECT segment, ts,
           unnest(['active_users_feed', 'likes', 'views', 'ctr', 'active_users_messages', 'messages']) AS metric,
           unnest([active_users_feed, likes, views, ctr_pct, active_users_messages, messages]) AS value
    FROM buckets
)
SELECT *,
       if(count(value) OVER previous = n, quantile_cont(value, 0.25) OVER previous, NULL) AS q25,
       if(count(value) OVER previous = n, quantile_cont(value, 0.75) OVER previous, NULL) AS q75,
       abs(value / nullif((value + lag(value, 2) OVER in_order) / 2, 0) - 1) AS jump
FROM series JOIN alert_rules USING (metric)
WINDOW in_order AS (PARTITION BY segment, metric, n, a ORDER BY ts),
       previous AS (PARTITION BY segment, metric, n, a ORDER BY ts ROWS BETWEEN n PRECEDING AND 1 PRECEDING)
