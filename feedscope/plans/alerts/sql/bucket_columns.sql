-- Part of other statements. Select items for the six metrics of a group of bucketed events.
count(DISTINCT user_id) FILTER (in_feed) AS active_users_feed,
count(post_id) FILTER (action = 'like') AS likes,
count(post_id) FILTER (action = 'view') AS views,
likes / nullif(views, 0) * 100 AS ctr_pct,
count(DISTINCT user_id) FILTER (NOT in_feed) AS active_users_messages,
count(user_id) FILTER (NOT in_feed) AS messages
