SELECT experiment, exp_group, bucket,
       count(*) AS units,
       sum(u.likes)::BIGINT AS likes,
       sum(u.views)::BIGINT AS views,
       sum(u.likes) / nullif(sum(u.views), 0) AS bucket_ctr
FROM (${units}) AS u JOIN (${user_buckets}) USING (user_id)
GROUP BY ALL
