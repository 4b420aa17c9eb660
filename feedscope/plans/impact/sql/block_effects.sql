-- Part of other statements. The total of each `block` of days in the relation `blocks` against its forecast.
-- The variance of a total is the sum of the covariances of all pairs of its days.
SELECT campaign, segment, metric, block,
       count(DISTINCT i.horizon)::INT AS day_count,
       (sum(i.actual) FILTER (i.horizon = j.horizon))::BIGINT AS actual_total,
       any_value(level) * day_count AS predicted_total,
       sqrt(sum(
           estimate_variance + noise_variance * (q * least(i.horizon, j.horizon) + (i.horizon = j.horizon)::INT)
       )) AS std_error,
       actual_total - predicted_total AS effect,
       effect - 1.959964 * std_error AS effect_low,
       effect + 1.959964 * std_error AS effect_high,
       (actual_total / nullif(predicted_total, 0) - 1) * 100 AS relative_pct,
       abs(effect) > 1.959964 * std_error AS significant
FROM blocks AS i
JOIN blocks AS j USING (campaign, segment, metric, block)
JOIN (${level_fits}) USING (campaign, segment, metric)
WHERE chosen
GROUP BY campaign, segment, metric, block
