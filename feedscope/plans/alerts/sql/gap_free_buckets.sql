-- Part of other statements. The six metrics of every bucket of the monitored days.
SELECT ts, ${bucket_columns}
FROM range(TIMESTAMP '2023-07-17', TIMESTAMP '2023-09-25', INTERVAL 15 MINUTE) AS monitored(ts)
LEFT JOIN (${bucketed_events}) USING (ts)
GROUP BY ts
