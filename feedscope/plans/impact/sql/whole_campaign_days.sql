-- Part of other statements. The days of each campaign for all users together.
WITH daily AS (${daily_totals}), studies AS (SELECT *, 'all' AS segment FROM campaigns)
${campaign_days}
