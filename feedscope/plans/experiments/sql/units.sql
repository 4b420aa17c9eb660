-- Part of other statements. One row per experiment, arm and user.
SELECT experiment, exp_group, is_test, user_id,
       count(*) FILTER (action = 'like') AS likes,
       count(*) FILTER (action = 'view') AS views,
       likes / nullif(views, 0) AS ctr
FROM (${exposures})
GROUP BY experiment, exp_group, is_test, user_id
