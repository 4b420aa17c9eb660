WITH campaigns AS (
    SELECT moment::DATE AS campaign, campaign - 11 AS pre_start, campaign AS post_start,
           campaign + 6 AS post_end, campaign + 6 AS followup_end
    FROM generate_series(DATE '2023-07-28', DATE '2023-09-18', INTERVAL 1 DAY) AS starts(moment)
),
days AS (${whole_campaign_days}),
blocks AS (SELECT *, 0 AS block FROM days WHERE horizon > 0)
SELECT metric, campaign AS start_date, actual_total, predicted_total, std_error, relative_pct, significant
FROM (${block_effects})
