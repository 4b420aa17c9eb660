WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY metric ORDER BY ts)
               - row_number() OVER (PARTITION BY metric, fired ORDER BY ts) AS incident
    FROM (${all_verdicts})
)
SELECT metric, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS buckets,
       min(value) AS min_value, max(value) AS max_value
FROM numbered
WHERE fired
GROUP BY metric, incident
