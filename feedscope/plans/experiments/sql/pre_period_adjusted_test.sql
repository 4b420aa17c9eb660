WITH paired AS (
    SELECT experiment, is_test, likes,
           (SELECT count(*) FROM feed_actions AS f
            WHERE f.user_id = u.user_id AND action = 'like'
              AND time::DATE BETWEEN start_date - 7 AND start_date - 1) AS x
    FROM experiments LEFT JOIN (${units}) AS u USING (experiment)
), fits AS (
    SELECT experiment, if(min(x) < max(x), regr_slope(likes, x), 0) AS slope, avg(x) AS mean_x
    FROM paired GROUP BY experiment
), samples AS (
    SELECT experiment, slope, is_test, likes - slope * (x - mean_x) AS value FROM paired JOIN fits USING (experiment)
)
SELECT experiment, n_control, n_test, slope, mean_control, mean_test, t, df, p_value FROM (${welch_test})
