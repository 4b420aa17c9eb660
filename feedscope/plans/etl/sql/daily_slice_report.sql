SELECT * FROM (${slice_report_backfill}) WHERE event_date = DATE '2023-09-21'
