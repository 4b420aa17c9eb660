WITH buckets AS (SELECT 'all' AS segment, * FROM (${gap_free_buckets}))
SELECT metric, ts, value, down, up, jump, fired FROM (${band_verdicts})
