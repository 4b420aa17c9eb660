WITH daily AS (
    SELECT [dimension, dimension_value] AS segment, time::DATE AS event_date,
           count(DISTINCT user_id) AS dau,
           count(post_id) FILTER (action = 'like') AS likes,
           count(post_id) FILTER (action = 'view') AS views
    FROM (SELECT *, ${slice_columns} FROM feed_actions)
    WHERE dimension_value IS NOT NULL
    GROUP BY ALL
), studies AS (
    SELECT DISTINCT campaigns.*, segment FROM campaigns JOIN daily ON event_date BETWEEN pre_start AND post_start - 1
),
days AS (${campaign_days}),
blocks AS (SELECT *, 0 AS block FROM days WHERE event_date BETWEEN post_start AND post_end)
SELECT campaign, segment[1] AS dimension, segment[2] AS dimension_value, metric,
       actual_total, predicted_total, std_error, relative_pct
FROM (${block_effects})
