-- Credit and deal rows with store, month and grand subtotals.
SELECT CASE grouping(month, location, category)
           WHEN 0 THEN 'category' WHEN 1 THEN 'location' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       month, location, category,
       CAST(sum(credit) AS DECIMAL(18,2)) AS credit, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT month, location, CASE WHEN is_used THEN 'USED' ELSE make END AS category, credit
      FROM clean_deals)
GROUP BY ROLLUP (month, location, category)
