-- Part of other statements. Each user's active days.
SELECT DISTINCT user_id, time::DATE AS event_date FROM feed_actions WHERE user_id IS NOT NULL
