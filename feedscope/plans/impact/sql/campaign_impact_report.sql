WITH days AS (${whole_campaign_days}),
blocks AS (SELECT *, 0 AS block FROM days WHERE event_date BETWEEN post_start AND post_end)
SELECT campaign, metric, actual_total, predicted_total, std_error, effect, effect_low, effect_high,
       effect / day_count AS average_effect, relative_pct, ${normal_tail} AS tail_probability
FROM (SELECT *, abs(effect) / nullif(std_error, 0) AS z FROM (${block_effects}))
