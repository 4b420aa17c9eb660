WITH figures AS (
    SELECT report_date,
           strftime(report_date, '%d/%m/%y') AS date_label,
           round_even(coalesce(dau_k, 0) * 100, 0) / 100 AS dau_k,
           round_even(coalesce(likes_k, 0) * 100, 0) / 100 AS likes_k,
           round_even(coalesce(views_k, 0) * 100, 0) / 100 AS views_k,
           round_even(ctr_pct * 100, 0) / 100 AS ctr_pct
    FROM (SELECT DATE '2023-09-21' AS report_date)
    LEFT JOIN (${weekly_kpis}) ON event_date = report_date
)
SELECT *,
       concat_ws(chr(10),
                 'Key metrics for ' || date_label,
                 printf('DAU: %.2f thousand', dau_k),
                 printf('Likes: %.2f thousand', likes_k),
                 printf('Views: %.2f thousand', views_k),
                 'CTR: ' || coalesce(printf('%.2f%%', ctr_pct), 'n/a')) AS message
FROM figures
