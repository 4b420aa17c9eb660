WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY ts) AS place
    FROM (${all_verdicts}) WHERE metric IN ('likes', 'views')
), counts AS (
    SELECT metric, place, dimension, dimension_value, count(post_id) AS events
    FROM (SELECT ts, post_id, action || 's' AS metric, ${slice_columns} FROM (${bucketed_events}))
    JOIN numbered USING (metric, ts)
    WHERE dimension_value IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT alert.metric, ts, dimension, dimension_value, n,
           sum(if(counts.place = alert.place, n * events, -events)) AS n_times_change
    FROM numbered AS alert
    JOIN counts ON counts.metric = alert.metric AND counts.place BETWEEN alert.place - n AND alert.place
    WHERE fired AND up IS NOT NULL
    GROUP BY ALL
)
SELECT metric, ts, dimension, dimension_value, n_times_change / n AS count_change
FROM changes
WHERE n_times_change <> 0
QUALIFY row_number() OVER (PARTITION BY metric, ts, dimension ORDER BY abs(n_times_change) DESC, dimension_value) = 1
