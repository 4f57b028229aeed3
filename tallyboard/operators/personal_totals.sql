-- Monthly vehicle credit per associate: all, new and used.
SELECT month, associate_id,
       CAST(sum(credit) AS DECIMAL(18,2)) AS personal_total,
       CAST(coalesce(sum(credit) FILTER (WHERE NOT is_used), 0) AS DECIMAL(18,2)) AS new_total,
       CAST(coalesce(sum(credit) FILTER (WHERE is_used), 0) AS DECIMAL(18,2)) AS used_total,
       CAST(count(*) AS BIGINT) AS n_rows
FROM clean_deals
GROUP BY ALL
