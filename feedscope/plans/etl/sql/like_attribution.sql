WITH known AS (SELECT * FROM feed_actions WHERE user_id IS NOT NULL AND post_id IS NOT NULL),
views AS (
    SELECT user_id, post_id, time AS view_time, min(exp_group) AS exp_group FROM known WHERE action = 'view' GROUP BY ALL
), matched AS (
    SELECT v.user_id, v.post_id, view_time, count(*) AS likes, min(epoch_us(l.time) - epoch_us(view_time)) / 1e6 AS waited
    FROM (SELECT * FROM known WHERE action = 'like') AS l
    ASOF JOIN views AS v ON l.user_id = v.user_id AND l.post_id = v.post_id AND l.time >= v.view_time
    WHERE epoch_us(l.time) - epoch_us(view_time) <= 1800e6
    GROUP BY ALL
)
SELECT user_id, post_id, view_time, exp_group,
       row_number() OVER (PARTITION BY user_id, post_id ORDER BY view_time) AS exposure,
       coalesce(likes, 0) AS likes,
       waited AS seconds_to_like
FROM views
LEFT JOIN matched USING (user_id, post_id, view_time)
