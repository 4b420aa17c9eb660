WITH empty AS (
    SELECT unnest(['feed', 'messages']) AS log_name, ts
    FROM range(TIMESTAMP '2023-07-17', TIMESTAMP '2023-09-25', INTERVAL 15 MINUTE) AS monitored(ts)
    EXCEPT
    SELECT if(in_feed, 'feed', 'messages'), ts FROM (${bucketed_events})
)
SELECT log_name, min(ts) AS silent_from, max(ts) + INTERVAL 15 MINUTE AS silent_until, 15 * count(*) AS minutes
FROM (SELECT *, epoch(ts) - 900 * row_number() OVER (PARTITION BY log_name ORDER BY ts) AS run FROM empty)
GROUP BY log_name, run
HAVING minutes >= 60
