WITH buckets AS (SELECT 'all' AS segment, * FROM (${stream_closed_buckets}))
SELECT metric, ts, value, down, up, jump FROM (${band_verdicts}) WHERE fired
