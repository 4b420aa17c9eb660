SELECT event_date, dau, new_users, left_users
FROM (${reported_days})
WHERE dau > 0 AND new_users > 0 AND left_users > 0
