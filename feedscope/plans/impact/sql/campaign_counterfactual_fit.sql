WITH days AS (${whole_campaign_days})
SELECT * EXCLUDE (segment) FROM (${level_fits})
