-- Part of other statements. The pairs of users who wrote to each other, in both directions.
SELECT user_id, receiver_id AS contact FROM message_actions WHERE user_id <> receiver_id
INTERSECT
SELECT receiver_id, user_id FROM message_actions
