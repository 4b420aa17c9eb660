SELECT event_date,
       if(days_ago < 7, 'current week', 'previous week') AS week_label,
       if(days_ago < 7, event_date, event_date + 7) AS chart_date,
       dau, new_users, left_users, ctr_pct
FROM (${reported_days})
