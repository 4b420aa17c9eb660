-- Part of other statements. The rows of both logs with their 15-minute bucket.
SELECT * REPLACE (loaded_at::TIMESTAMP AS loaded_at), time_bucket(INTERVAL 15 MINUTE, time::TIMESTAMP) AS ts
FROM (
    SELECT *, true AS in_feed FROM feed_actions
    UNION ALL BY NAME
    SELECT *, false AS in_feed FROM message_actions
)
