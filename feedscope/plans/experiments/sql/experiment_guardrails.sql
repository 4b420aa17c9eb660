WITH days AS (
    SELECT experiment, is_test, user_id, count(DISTINCT time::DATE) AS active_days FROM (${exposures}) GROUP BY ALL
), sent AS (
    SELECT experiment, user_id, count(receiver_id) AS messages
    FROM experiments JOIN message_actions ON time::DATE BETWEEN start_date AND end_date
    GROUP BY ALL
), samples AS (
    SELECT experiment, is_test,
           unnest(['likes', 'views', 'active_days', 'messages_sent']) AS metric,
           unnest([likes, views, active_days, coalesce(messages, 0)]) AS value
    FROM experiments
    LEFT JOIN (${units}) USING (experiment)
    LEFT JOIN days USING (experiment, is_test, user_id)
    LEFT JOIN sent USING (experiment, user_id)
)
${welch_test}
