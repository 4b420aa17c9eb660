SELECT exp_group,
       count(*) AS users,
       sum(user_likes)::BIGINT AS likes,
       sum(user_views)::BIGINT AS views,
       likes / nullif(views, 0) AS ctr,
       max(user_views) AS max_user_views
FROM (
    SELECT exp_group, count(*) FILTER (action = 'like') AS user_likes, count(*) FILTER (action = 'view') AS user_views
    FROM feed_actions
    WHERE user_id IS NOT NULL AND time::DATE BETWEEN DATE '2023-07-30' AND DATE '2023-08-05'
    GROUP BY exp_group, user_id
)
WHERE exp_group IS NOT NULL
GROUP BY exp_group
