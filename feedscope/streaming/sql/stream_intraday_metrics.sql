SELECT * EXCLUDE (event_date, hm) FROM (${intraday_metrics})
