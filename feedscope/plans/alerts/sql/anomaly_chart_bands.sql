SELECT metric, ts, value, q25, q75,
       avg(q25 - a * (q75 - q25)) OVER centred AS down,
       avg(q75 + a * (q75 - q25)) OVER centred AS up
FROM (${all_verdicts})
WINDOW centred AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN n // 2 PRECEDING AND (n - 1) // 2 FOLLOWING)
