WITH weeks AS (SELECT DISTINCT user_id, date_trunc('week', event_date)::DATE AS week FROM (${active_user_days})),
members AS (SELECT user_id, min(week) AS cohort_week FROM weeks GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM members GROUP BY cohort_week)
SELECT cohort_week,
       ((week - cohort_week) // 7)::INT AS weeks_since,
       cohort_users,
       count(*) AS active_users,
       100 * active_users / cohort_users AS retention_pct
FROM weeks JOIN members USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_users
