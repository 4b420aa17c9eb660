WITH days AS (${whole_campaign_days}),
blocks AS (SELECT *, ((event_date - post_end + 6) // 7)::INT AS block FROM days WHERE event_date > post_end)
SELECT campaign, metric, block AS week_after, day_count,
       actual_total, predicted_total, std_error, relative_pct, significant
FROM (${block_effects})
