WITH samples AS (${bucket_samples})
SELECT experiment, n_control, n_test, u, p_value FROM (${rank_test})
