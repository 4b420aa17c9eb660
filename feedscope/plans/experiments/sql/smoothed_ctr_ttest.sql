WITH samples AS (
    SELECT experiment, is_test,
           (likes + 5 * (sum(likes) OVER arm / nullif(sum(views) OVER arm, 0))) / (views + 5) AS value
    FROM experiments LEFT JOIN (${units}) USING (experiment)
    WINDOW arm AS (PARTITION BY experiment, is_test)
)
${welch_test}
