WITH sliced AS (
    SELECT * REPLACE (coalesce(dimension_value, 'unknown') AS dimension_value)
    FROM (
        SELECT *, ${slice_columns}
        FROM (${feed_groups}) FULL JOIN (${messaging_per_day}) USING (event_date, user_id)
    )
)
${slice_sums}
