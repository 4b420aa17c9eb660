-- Part of other statements. The moments of both sides of the relation `samples`, which has `is_test`, `value`
-- and any keys.
SELECT * EXCLUDE (is_test, value),
       count(value) FILTER (NOT is_test) AS n_control,
       count(value) FILTER (is_test) AS n_test,
       avg(value) FILTER (NOT is_test) AS mean_control,
       avg(value) FILTER (is_test) AS mean_test,
       var_samp(value) FILTER (NOT is_test) AS v1,
       var_samp(value) FILTER (is_test) AS v2
FROM samples
GROUP BY ALL
