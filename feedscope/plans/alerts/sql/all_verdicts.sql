-- Part of other statements. The verdicts on the totals of all history.
WITH buckets AS (SELECT 'all' AS segment, * FROM (${intraday_metrics}))
${band_verdicts}
