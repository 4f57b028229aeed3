-- Each store's monthly credit per category and its share of the store's credit.
SELECT month, location, category, credit,
       CAST(credit AS DOUBLE) / sum(CAST(credit AS DOUBLE)) OVER (PARTITION BY month, location) AS share
FROM (SELECT month, location, CASE WHEN is_used THEN 'USED' ELSE make END AS category,
             CAST(sum(credit) AS DECIMAL(18,2)) AS credit
      FROM clean_deals GROUP BY ALL)
