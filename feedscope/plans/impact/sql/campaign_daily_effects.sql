WITH days AS (${whole_campaign_days}),
during AS (SELECT * FROM days WHERE event_date BETWEEN post_start AND post_end),
blocks AS (
    SELECT *, {'last_day': event_date, 'running': false} AS block FROM during
    UNION ALL
    SELECT *, {'last_day': unnest(generate_series(event_date, post_end, INTERVAL 1 DAY))::DATE, 'running': true}
    FROM during
), effects AS (SELECT *, block.last_day AS event_date, block.running FROM (${block_effects}))
SELECT campaign, metric, event_date,
       own.actual_total AS actual, own.predicted_total AS predicted, own.effect, own.effect_low, own.effect_high,
       so_far.effect AS cumulative_effect, so_far.effect_low AS cumulative_low, so_far.effect_high AS cumulative_high
FROM effects AS own JOIN effects AS so_far USING (campaign, metric, event_date)
WHERE so_far.running AND NOT own.running
