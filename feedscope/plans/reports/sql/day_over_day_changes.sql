WITH counted_feed AS (SELECT * FROM feed_actions),
series AS (
    SELECT event_date,
           unnest(['dau', 'new_users', 'left_users', 'ctr_pct',
                   'likes_per_user', 'views_per_user', 'messages_per_user']) AS metric,
           unnest([dau, new_users, left_users, ctr_pct, likes_per_user, views_per_user, messages_per_user]) AS value
    FROM (${audience_days})
)
SELECT today.*,
       yesterday.value AS previous_value,
       (today.value / nullif(yesterday.value, 0) - 1) * 100 AS change_pct
FROM series AS today
LEFT JOIN series AS yesterday ON yesterday.metric = today.metric AND yesterday.event_date = today.event_date - 1
