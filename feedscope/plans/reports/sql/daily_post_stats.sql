SELECT time::DATE AS event_date, post_id,
       count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (action = 'view') AS views,
       likes / nullif(views, 0) AS ctr
FROM feed_actions
WHERE user_id IS NOT NULL AND post_id IS NOT NULL
GROUP BY event_date, post_id
