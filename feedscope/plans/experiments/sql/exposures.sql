-- Part of other statements. The feed rows of each experiment.
SELECT experiment, exp_group = test_group AS is_test, feed_actions.*
FROM experiments
JOIN feed_actions ON exp_group IN (control_group, test_group) AND time::DATE BETWEEN start_date AND end_date
WHERE user_id IS NOT NULL
