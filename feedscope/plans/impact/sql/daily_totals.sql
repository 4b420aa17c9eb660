-- Part of other statements. The three daily metrics of all users, in the layout that `level_fits` reads.
SELECT 'all' AS segment, event_date, dau, likes, views FROM (${daily_feed_metrics})
