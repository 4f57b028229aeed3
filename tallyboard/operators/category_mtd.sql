-- Credit and deal rows per month, associate and vehicle category.
SELECT month, associate_id,
       CASE WHEN is_used THEN 'USED' ELSE make END AS category,
       CAST(sum(credit) AS DECIMAL(18,2)) AS mtd,
       CAST(count(*) AS BIGINT) AS n_rows
FROM clean_deals
GROUP BY ALL
