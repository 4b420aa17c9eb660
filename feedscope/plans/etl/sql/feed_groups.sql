-- Part of other statements. Likes and views per day, user and set of attributes.
SELECT time::DATE AS event_date, user_id, os, age, gender,
       count(post_id) FILTER (action = 'like') AS likes,
       count(post_id) FILTER (action = 'view') AS views
FROM feed_actions
GROUP BY ALL
