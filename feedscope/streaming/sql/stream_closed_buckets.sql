WITH logged AS (SELECT *, ts + INTERVAL 20 MINUTE AS deadline FROM (${bucketed_events}))
SELECT ts, ${bucket_columns}
FROM logged
WHERE loaded_at < deadline AND deadline <= (SELECT max(loaded_at) FROM logged)
GROUP BY ts
HAVING bool_or(in_feed)
