-- Part of other statements. Every day of each row of the relation `studies`, which is a campaign and a
-- `segment`, with its values from the relation `daily`. The campaign's first day has horizon 1.
SELECT campaign, segment, event_date, pre_start, post_start, post_end,
       event_date - post_start + 1 AS horizon,
       unnest(['dau', 'likes', 'views']) AS metric,
       unnest([coalesce(dau, 0), coalesce(likes, 0), coalesce(views, 0)]) AS actual
FROM (SELECT *, unnest(generate_series(pre_start, followup_end, INTERVAL 1 DAY))::DATE AS event_date FROM studies)
LEFT JOIN daily USING (segment, event_date)
