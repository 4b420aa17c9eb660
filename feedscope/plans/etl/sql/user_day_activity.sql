SELECT user_id, event_date,
       likes IS NOT NULL AS in_feed,
       coalesce(likes, 0)::BIGINT AS likes,
       coalesce(views, 0)::BIGINT AS views,
       coalesce(messages_sent, 0) AS messages_sent,
       coalesce(users_sent, 0) AS users_sent,
       coalesce(messages_received, 0) AS messages_received,
       coalesce(users_received, 0) AS users_received
FROM (
    SELECT event_date, user_id, sum(likes) AS likes, sum(views) AS views
    FROM (${feed_groups}) WHERE user_id IS NOT NULL GROUP BY ALL
)
FULL JOIN (${messaging_per_day}) USING (event_date, user_id)
