WITH samples AS (SELECT experiment, is_test, ctr AS value FROM experiments LEFT JOIN (${units}) USING (experiment)),
pooled AS (
    SELECT *,
           if(v1 + v2 > 1e-24, n_control + n_test - 2, NULL)::DOUBLE AS df,
           (mean_control - mean_test)
               / sqrt(((n_control - 1) * v1 + (n_test - 1) * v2) / df * (1 / n_control + 1 / n_test)) AS t
    FROM (${sample_moments})
)
SELECT experiment, 'student' AS method, n_control, n_test, mean_control, mean_test, t, df, ${t_two_tails} AS p_value
FROM pooled
UNION ALL BY NAME
SELECT 'welch' AS method, * FROM (${welch_test})
