SELECT event_date,
       strftime(event_date, '%m-%d') AS day_label,
       dau / 1000 AS dau_k,
       likes / 1000 AS likes_k,
       views / 1000 AS views_k,
       ctr * 100 AS ctr_pct
FROM (${daily_feed_metrics})
WHERE event_date BETWEEN DATE '2023-09-15' AND DATE '2023-09-21'
