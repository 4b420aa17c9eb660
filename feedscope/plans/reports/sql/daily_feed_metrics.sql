SELECT time::DATE AS event_date,
       count(DISTINCT user_id) AS dau,
       count(post_id) FILTER (action = 'view') AS views,
       count(post_id) FILTER (action = 'like') AS likes,
       likes / nullif(views, 0) AS ctr,
       likes / nullif(dau, 0) AS likes_per_user,
       views / nullif(dau, 0) AS views_per_user
FROM feed_actions
GROUP BY event_date
