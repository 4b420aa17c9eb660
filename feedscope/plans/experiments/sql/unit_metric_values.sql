-- Part of other statements. Each unit's CTR and linearized likes, one row each.
SELECT experiment, exp_group,
       unnest(['ctr', 'linearized_likes']) AS metric,
       unnest([likes / nullif(views, 0), linearized_likes]) AS value
FROM (${linearized_likes})
