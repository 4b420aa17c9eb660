WITH fenced AS (
    SELECT experiment, exp_group, ctr,
           quantile_cont(ctr, 0.25) OVER arm AS q25,
           quantile_cont(ctr, 0.75) OVER arm AS q75,
           ctr < q25 - 1.5 * (q75 - q25) - 1e-9 OR ctr > q75 + 1.5 * (q75 - q25) + 1e-9 AS outlier
    FROM (${units})
    WHERE ctr IS NOT NULL
    WINDOW arm AS (PARTITION BY experiment, exp_group)
)
SELECT experiment, exp_group, count(*) AS units, q25, median(ctr) AS median, q75,
       least(min(ctr) FILTER (NOT outlier), q25) AS whisker_low,
       greatest(max(ctr) FILTER (NOT outlier), q75) AS whisker_high,
       count(*) FILTER (outlier) AS outliers
FROM fenced
GROUP BY experiment, exp_group, q25, q75
