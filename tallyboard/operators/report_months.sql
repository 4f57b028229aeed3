-- Calendar facts of every month with sales.
SELECT DISTINCT month, CAST(day(last_day(month)) AS INTEGER) AS days_in_month,
       strftime(month, '%B %Y') AS month_label, strftime(month, '%Y-%m') AS month_key
FROM clean_deals
