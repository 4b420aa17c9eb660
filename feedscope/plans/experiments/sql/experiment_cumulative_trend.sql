WITH days AS (
    SELECT experiment, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS event_date
    FROM experiments
), samples AS (
    SELECT days.experiment, event_date, is_test,
           count(*) FILTER (action = 'like') / nullif(count(*) FILTER (action = 'view'), 0) AS value
    FROM days LEFT JOIN (${exposures}) AS seen ON seen.experiment = days.experiment AND time::DATE <= event_date
    GROUP BY days.experiment, event_date, is_test, user_id
)
${welch_test}
