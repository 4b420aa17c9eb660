WITH buckets AS (
    SELECT poll_ts AS segment, ts, ${bucket_columns}
    FROM range(TIMESTAMP '2023-09-22', TIMESTAMP '2023-09-25', INTERVAL 15 MINUTE) AS polls(poll_ts)
    JOIN (${bucketed_events}) ON ts >= (poll_ts::DATE - 1)::TIMESTAMP AND ts < poll_ts AND loaded_at < poll_ts
    GROUP BY poll_ts, ts
    HAVING bool_or(in_feed)
)
SELECT segment AS poll_ts, metric, ts, value, down, up, jump, fired
FROM (${band_verdicts})
QUALIFY ts = max(ts) OVER (PARTITION BY segment)
