-- Part of other statements. The six counters of the relation `sliced`, per day and slice.
SELECT event_date, dimension, dimension_value,
       coalesce(sum(likes), 0)::BIGINT AS likes,
       coalesce(sum(views), 0)::BIGINT AS views,
       coalesce(sum(messages_sent), 0)::BIGINT AS messages_sent,
       coalesce(sum(messages_received), 0)::BIGINT AS messages_received,
       coalesce(sum(users_sent), 0)::BIGINT AS users_sent,
       coalesce(sum(users_received), 0)::BIGINT AS users_received
FROM sliced
WHERE dimension_value IS NOT NULL
GROUP BY ALL
