SELECT experiment, exp_group,
       count(DISTINCT user_id) AS units,
       count(*) FILTER (pause IS NULL OR pause > 1800) AS sessions,
       count(*) FILTER (action = 'view') AS views,
       coalesce(sum(pause) FILTER (pause <= 1800), 0) AS seconds_online,
       seconds_online / units AS seconds_per_unit,
       seconds_online / nullif(views, 0) AS seconds_per_view
FROM (
    SELECT *, (epoch_us(time) - lag(epoch_us(time)) OVER history) / 1e6 AS pause
    FROM (${exposures})
    WINDOW history AS (PARTITION BY experiment, exp_group, user_id ORDER BY time)
)
GROUP BY experiment, exp_group
