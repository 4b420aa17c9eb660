-- Part of other statements. The audience and engagement of each day of the relation `counted_feed`.
WITH spans AS (
    SELECT min(time::DATE) AS first_day, max(time::DATE) AS last_day
    FROM counted_feed WHERE user_id IS NOT NULL GROUP BY user_id
), days AS (
    SELECT time::DATE AS event_date,
           count(DISTINCT user_id) AS dau,
           count(*) FILTER (action = 'like') AS likes,
           count(*) FILTER (action = 'view') AS views
    FROM counted_feed WHERE user_id IS NOT NULL GROUP BY event_date
)
SELECT *,
       (SELECT count(*) FROM spans WHERE first_day = event_date) AS new_users,
       (SELECT count(*) FROM spans WHERE last_day + 15 = event_date) AS left_users,
       likes / nullif(views, 0) * 100 AS ctr_pct,
       likes / dau AS likes_per_user,
       views / dau AS views_per_user,
       (SELECT count(receiver_id) FROM message_actions WHERE time::DATE = event_date) / dau AS messages_per_user
FROM days
