SELECT user_id,
       min(time)::DATE AS first_date,
       max(time)::DATE AS last_date,
       last_date + 15 AS left_date,
       count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (action = 'view') AS views
FROM feed_actions
WHERE user_id IS NOT NULL
GROUP BY user_id
