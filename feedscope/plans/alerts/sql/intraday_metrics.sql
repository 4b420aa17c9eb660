SELECT ts, ts::DATE AS event_date, strftime(ts, '%H:%M') AS hm, ${bucket_columns}
FROM (${bucketed_events})
GROUP BY ts
HAVING bool_or(in_feed)
