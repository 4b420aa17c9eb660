WITH sliced AS (
    SELECT post_id, action, time::DATE AS event_date,
           loaded_at::TIMESTAMP < time::DATE + INTERVAL 33 HOUR AS published,
           ${slice_columns}
    FROM feed_actions
)
SELECT event_date, dimension, dimension_value,
       count(post_id) FILTER (action = 'like') AS likes,
       count(post_id) FILTER (action = 'view') AS views,
       if(bool_or(published), count(post_id) FILTER (action = 'like' AND published), NULL) AS first_likes,
       if(bool_or(published), count(post_id) FILTER (action = 'view' AND published), NULL) AS first_views,
       CASE WHEN first_likes IS NULL THEN 'inserted'
            WHEN likes <> first_likes OR views <> first_views THEN 'updated'
            ELSE 'unchanged' END AS merge_result
FROM sliced
WHERE dimension_value IS NOT NULL
GROUP BY event_date, dimension, dimension_value
