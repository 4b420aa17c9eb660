WITH observed AS (
    UNPIVOT (
        SELECT user_id, time, min(COLUMNS(['age', 'gender', 'os', 'exp_group']))::VARCHAR
        FROM feed_actions
        WHERE user_id IS NOT NULL
        GROUP BY user_id, time
    ) ON age, gender, os, exp_group INTO NAME attribute VALUE value
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id, attribute ORDER BY time)
               - row_number() OVER (PARTITION BY user_id, attribute, value ORDER BY time) AS run
    FROM observed
)
SELECT user_id, attribute, value, min(time) AS valid_from, max(time) AS last_seen,
       lead(min(time)) OVER (PARTITION BY user_id, attribute ORDER BY min(time)) AS valid_to
FROM numbered
GROUP BY user_id, attribute, value, run
