SELECT experiment, exp_group, user_id, likes, views,
       sum(likes) FILTER (NOT is_test) OVER whole / nullif(sum(views) FILTER (NOT is_test) OVER whole, 0)
           AS control_ctr,
       likes - control_ctr * views AS linearized_likes
FROM (${units})
WINDOW whole AS (PARTITION BY experiment)
