WITH buckets AS (
    SELECT 'all' AS segment, * FROM (${intraday_metrics})
    WHERE ts >= TIMESTAMP '2023-09-21 00:00:00' AND ts < TIMESTAMP '2023-09-22 14:00:00'
)
SELECT metric, ts, strftime(ts, '%H:%M') AS hm, value, down, up, deviation_pct, jump, fired,
       CASE WHEN fired THEN printf(
           'Alert: %s %s at %s UTC. Value %.2f, deviation from the expected %s.',
           metric,
           CASE WHEN NOT outside_band THEN 'has jumped' WHEN value > up THEN 'is above its band'
                ELSE 'is below its band' END,
           hm,
           round_even(value * 100, 0) / 100,
           coalesce(printf('%.2f%%', round_even(deviation_pct * 100, 0)::BIGINT / 100), 'n/a')
       ) END AS message
FROM (${band_verdicts})
QUALIFY ts = max(ts) OVER (PARTITION BY metric)
