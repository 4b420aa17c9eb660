-- Part of other statements. The model of each baseline in the relation `days` under each variance ratio.
WITH RECURSIVE filtered AS (
    SELECT campaign, segment, metric, horizon, unnest([0, 0.001, 0.01, 0.1, 1, 10])::DOUBLE AS q,
           actual::DOUBLE AS level, 1::DOUBLE AS p, 0::DOUBLE AS squares, 0::DOUBLE AS logs, 0 AS steps
    FROM days WHERE event_date = pre_start
    UNION ALL
    SELECT campaign, segment, metric, days.horizon, q,
           level + (actual - level) * (p + q) / (p + q + 1),
           (p + q) / (p + q + 1),
           squares + (actual - level) * (actual - level) / (p + q + 1),
           logs + ln(p + q + 1),
           steps + 1
    FROM filtered JOIN days USING (campaign, segment, metric)
    WHERE days.horizon = filtered.horizon + 1 AND days.horizon <= 0
)
SELECT campaign, segment, metric, q, level,
       squares / steps AS noise_variance,
       noise_variance * p AS estimate_variance,
       steps * ln(nullif(noise_variance, 0)) + logs AS score,
       row_number() OVER (PARTITION BY campaign, segment, metric ORDER BY score, q) = 1 AS chosen
FROM filtered
WHERE horizon = 0
