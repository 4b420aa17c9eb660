WITH counted_feed AS (SELECT * FROM feed_actions)
SELECT event_date, dau, new_users, left_users FROM (${audience_days})
