WITH linearized AS (
    SELECT *, exp_group = test_group AS is_test FROM experiments LEFT JOIN (${linearized_likes}) USING (experiment)
), samples AS (
    SELECT experiment, is_test, linearized_likes AS value FROM linearized
), overall AS (
    SELECT experiment,
           count(*) FILTER (NOT is_test) AS n_control,
           count(*) FILTER (is_test) AS n_test,
           any_value(control_ctr) AS ctr_control,
           sum(likes) FILTER (is_test) / nullif(sum(views) FILTER (is_test), 0) AS ctr_test
    FROM linearized GROUP BY experiment
)
SELECT overall.*, t, df, p_value
FROM (${welch_test}) JOIN overall USING (experiment)
