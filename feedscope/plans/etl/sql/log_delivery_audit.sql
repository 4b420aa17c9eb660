WITH logged AS (
    SELECT * REPLACE (time::TIMESTAMP AS time, loaded_at::TIMESTAMP AS loaded_at)
    FROM (
        SELECT 'feed' AS log_name, * FROM feed_actions
        UNION ALL BY NAME
        SELECT 'messages' AS log_name, * FROM message_actions
    )
)
SELECT log_name, time::DATE AS event_date,
       count(*) AS row_count,
       count(*) - count(DISTINCT (user_id, receiver_id, post_id, action, time, age, gender, os, exp_group))
           AS repeated_rows,
       count(*) FILTER (time > loaded_at) AS clock_ahead,
       count(*) FILTER (loaded_at >= time_bucket(INTERVAL 15 MINUTE, time) + INTERVAL 15 MINUTE) AS missed_poll,
       count(*) FILTER (loaded_at >= time::DATE + INTERVAL 33 HOUR) AS missed_daily_run,
       max(epoch_us(loaded_at) - epoch_us(time)) / 1e6 AS max_delay_seconds
FROM logged
GROUP BY log_name, event_date
