-- Credit per selling day and cumulative month-to-date credit per associate.
SELECT associate_id, sale_date, month, day_credit,
       CAST(sum(day_credit) OVER (PARTITION BY associate_id, month ORDER BY sale_date) AS DECIMAL(18,2)) AS mtd_credit
FROM (SELECT associate_id, sale_date, month, CAST(sum(credit) AS DECIMAL(18,2)) AS day_credit
      FROM clean_deals GROUP BY ALL)
