-- Part of other statements. Welch's test on the relation `samples`.
SELECT *, ${t_two_tails} AS p_value
FROM (
    SELECT * EXCLUDE (v1, v2, s1, s2),
           if(v1 + v2 > 1e-24, (mean_control - mean_test) / sqrt(s1 + s2), NULL) AS t,
           if(v1 + v2 > 1e-24, pow(s1 + s2, 2) / (s1 * s1 / (n_control - 1) + s2 * s2 / (n_test - 1)), NULL) AS df
    FROM (SELECT *, v1 / n_control AS s1, v2 / n_test AS s2 FROM (${sample_moments}))
)
