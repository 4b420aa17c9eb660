WITH shown AS (${reported_days}),
compared AS (
    SELECT unnest(['dau', 'new_users', 'left_users', 'ctr_pct', 'likes', 'views', 'messages']) AS metric,
           unnest([d.dau, d.new_users, d.left_users, d.ctr_pct,
                   d.likes_per_user, d.views_per_user, d.messages_per_user]) AS exact,
           unnest([p.dau, p.new_users, p.left_users, p.ctr_pct,
                   p.likes_per_user, p.views_per_user, p.messages_per_user]) AS baseline
    FROM shown AS d JOIN shown AS p ON p.days_ago = d.days_ago + 1
    WHERE d.days_ago = 0
    UNION ALL
    SELECT 'wau', sum(dau) FILTER (days_ago <= 6), sum(dau) FILTER (days_ago >= 6) FROM shown
), rounded AS (
    SELECT metric,
           round_even(exact * 100, 0) / 100 AS value,
           round_even((value / nullif(baseline, 0) - 1) * 100 * 100, 0)::BIGINT / 100 AS change
    FROM compared
), figures AS (
    SELECT DATE '2023-09-21' AS report_date,
           map(list(metric), list(value)) AS v,
           map(list(metric), list(change)) AS c,
           map(list(metric), list(coalesce(printf('%+.2f%%', change), 'n/a'))) AS said
    FROM rounded
)
SELECT report_date,
       v['dau']::BIGINT AS dau, c['dau'] AS dau_dtd,
       v['wau']::BIGINT AS wau, c['wau'] AS wau_wtw,
       v['new_users']::BIGINT AS new_users, c['new_users'] AS new_users_dtd,
       v['left_users']::BIGINT AS left_users, c['left_users'] AS left_users_dtd,
       v['ctr_pct'] AS ctr_pct, c['ctr_pct'] AS ctr_pct_dtd,
       v['likes'] AS likes_per_user, c['likes'] AS likes_per_user_dtd,
       v['views'] AS views_per_user, c['views'] AS views_per_user_dtd,
       v['messages'] AS messages_per_user, c['messages'] AS messages_per_user_dtd,
       post_id AS top_post_id, likes AS top_post_likes, views AS top_post_views,
       concat_ws(chr(10),
                 'Metrics for ' || strftime(report_date, '%d/%m/%y'),
                 printf('DAU: %d (%s day on day)', dau, said['dau']),
                 printf('WAU: %d (%s week on week)', wau, said['wau']),
                 printf('New users: %d (%s day on day)', new_users, said['new_users']),
                 printf('Users who left: %d (%s day on day)', left_users, said['left_users']),
                 printf('CTR: %s (%s day on day)', coalesce(printf('%.2f%%', ctr_pct), 'n/a'), said['ctr_pct']),
                 printf('Likes per user: %s (%s day on day)',
                        coalesce(printf('%.2f', likes_per_user), 'n/a'), said['likes']),
                 printf('Views per user: %s (%s day on day)',
                        coalesce(printf('%.2f', views_per_user), 'n/a'), said['views']),
                 printf('Messages per user: %s (%s day on day)',
                        coalesce(printf('%.2f', messages_per_user), 'n/a'), said['messages']),
                 'Most viewed post: ' || coalesce(printf('%d (%d likes, %d views)', post_id, likes, views), 'none')
       ) AS message
FROM figures
LEFT JOIN (${daily_top_posts}) ON event_date = report_date AND post_rank = 1
