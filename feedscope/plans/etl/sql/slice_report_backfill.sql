WITH counters AS (
    SELECT sent.*, count(m.user_id) AS messages_received, count(DISTINCT m.user_id) AS users_received
    FROM (${sent_per_day}) AS sent
    JOIN message_actions AS m ON m.receiver_id = sent.user_id AND m.time::TIMESTAMP < event_date + INTERVAL 33 HOUR
    GROUP BY ALL
), sliced AS (
    SELECT *, ${slice_columns}
    FROM (${feed_groups}) LEFT JOIN counters USING (event_date, user_id)
)
${slice_sums}
