WITH sizes AS (
    SELECT experiment,
           count(*) FILTER (NOT is_test) AS n_control,
           count(*) FILTER (is_test) AS n_test,
           count(user_id) - count(DISTINCT user_id) AS users_in_both,
           pow(n_control - n_test, 2) / nullif(n_control + n_test, 0) AS chi_square,
           sqrt(chi_square) AS z
    FROM experiments LEFT JOIN (${units}) USING (experiment)
    GROUP BY experiment
)
SELECT *, p_value <= 0.05 AS imbalanced
FROM (SELECT * EXCLUDE (z), 2 * ${normal_tail} AS p_value FROM sizes)
