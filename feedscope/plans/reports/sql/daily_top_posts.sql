SELECT event_date,
       (row_number() OVER (PARTITION BY event_date ORDER BY views DESC, post_id))::INT AS post_rank,
       post_id, views, likes
FROM (${daily_post_stats})
QUALIFY post_rank <= 10
