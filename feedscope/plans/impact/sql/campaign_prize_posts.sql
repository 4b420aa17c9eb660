SELECT campaign,
       (row_number() OVER (PARTITION BY campaign ORDER BY likes DESC, post_id))::INT AS post_rank,
       post_id, likes, views
FROM (
    SELECT campaign, post_id, count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views
    FROM campaigns JOIN feed_actions ON time::DATE BETWEEN post_start AND post_end
    WHERE post_id IS NOT NULL
    GROUP BY ALL
)
WHERE likes > 0
QUALIFY post_rank <= 3
