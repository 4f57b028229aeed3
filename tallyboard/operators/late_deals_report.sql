-- Credit reaching each month only after it closed, and how late.
SELECT month, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE days_late > 0) AS BIGINT) AS late_rows,
       CAST(coalesce(sum(credit) FILTER (WHERE days_late > 0), 0) AS DECIMAL(18,2)) AS late_credit,
       CAST(max(days_late) FILTER (WHERE days_late > 0) AS INTEGER) AS max_days_late
FROM (SELECT month, credit,
             date_diff('day', last_day(month), CAST(timezone('UTC', received_at) AS DATE)) AS days_late
      FROM clean_deals)
GROUP BY month
