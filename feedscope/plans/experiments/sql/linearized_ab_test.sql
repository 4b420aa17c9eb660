WITH experiments AS (
    SELECT *, DATE '2023-07-30' AS start_date, DATE '2023-08-05' AS end_date
    FROM (VALUES ('first', 0, 3), ('second', 1, 2)) AS pairs(experiment, control_group, test_group)
), samples AS (
    SELECT control_group, test_group, metric, exp_group = test_group AS is_test, value
    FROM (SELECT *, unnest(['ctr', 'linearized_likes']) AS metric FROM experiments)
    LEFT JOIN (${unit_metric_values}) USING (experiment, metric)
)
SELECT control_group, test_group, metric, n_control, n_test, mean_test - mean_control AS mean_difference, t, df, p_value
FROM (${welch_test})
