WITH buckets AS (
    SELECT os AS segment, ts, ${bucket_columns}
    FROM (${bucketed_events}) WHERE os IS NOT NULL GROUP BY os, ts
)
SELECT segment AS os, metric, ts, value, down, up, jump, fired
FROM (${band_verdicts})
WHERE metric IN ('active_users_feed', 'likes', 'views', 'ctr')
