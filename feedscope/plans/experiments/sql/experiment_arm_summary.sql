SELECT experiment, exp_group,
       count(user_id) AS units,
       count(ctr) AS units_with_ctr,
       coalesce(sum(u.likes), 0)::BIGINT AS likes,
       coalesce(sum(u.views), 0)::BIGINT AS views,
       avg(ctr) AS mean_ctr,
       median(ctr) AS median_ctr,
       sum(u.likes) / nullif(sum(u.views), 0) AS global_ctr
FROM (SELECT experiment, unnest([control_group, test_group]) AS exp_group FROM experiments)
LEFT JOIN (${units}) AS u USING (experiment, exp_group)
GROUP BY ALL
