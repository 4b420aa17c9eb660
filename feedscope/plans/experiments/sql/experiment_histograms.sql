SELECT experiment, metric, exp_group,
       if(span = 0, 0, least(19, floor(20 * (value - low) / span + 1e-9)))::INT AS bin,
       low + span * bin / 20 AS bin_low,
       low + span * (bin + 1) / 20 AS bin_high,
       count(*) AS units
FROM (
    SELECT *, min(value) OVER chart AS low, max(value) OVER chart - low AS span
    FROM (${unit_metric_values})
    WHERE value IS NOT NULL
    WINDOW chart AS (PARTITION BY experiment, metric)
)
GROUP BY ALL
