WITH residuals AS (
    SELECT *, sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS overall, likes - overall * views AS residual
    FROM (${units})
    WINDOW arm AS (PARTITION BY experiment, is_test)
), sides AS (
    SELECT experiment, is_test, overall, var_samp(residual) / count(*) / pow(avg(views), 2) AS variance
    FROM residuals GROUP BY ALL
)
SELECT experiment,
       max(overall) FILTER (NOT is_test) AS ctr_control,
       max(overall) FILTER (is_test) AS ctr_test,
       ctr_test - ctr_control AS difference,
       if(count(variance) = 2 AND sum(variance) > 1e-24, sqrt(sum(variance)), NULL) AS std_error,
       difference - 1.959964 * std_error AS diff_low,
       difference + 1.959964 * std_error AS diff_high,
       (1.959964 + 0.841621) * std_error AS detectable_difference
FROM experiments LEFT JOIN sides USING (experiment)
GROUP BY experiment
