-- Part of other statements. The verdict on every row of the relation `buckets`.
SELECT *,
       (value / nullif((down + up) / 2, 0) - 1) * 100 AS deviation_pct,
       coalesce(down - value > 1e-9 OR value - up > 1e-9, false) AS outside_band,
       coalesce(jump - 0.2 > 1e-9, false) AS jumped,
       outside_band OR jumped AS fired
FROM (
    SELECT *, avg(q25 - a * (q75 - q25)) OVER recent AS down, avg(q75 + a * (q75 - q25)) OVER recent AS up
    FROM (${rolling_quartiles})
    WINDOW recent AS (PARTITION BY segment, metric, n, a ORDER BY ts ROWS n // 2 PRECEDING)
)
