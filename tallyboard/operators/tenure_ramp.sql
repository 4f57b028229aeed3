-- Average monthly credit by whole calendar months since hire.
SELECT CAST((year(p.month) * 12 + month(p.month)) - (year(r.hired_on) * 12 + month(r.hired_on)) AS INTEGER) AS tenure,
       CAST(count(*) AS BIGINT) AS n_associate_months, avg(CAST(p.total AS DOUBLE)) AS avg_credit
FROM (SELECT month, associate_id, sum(credit) AS total FROM clean_deals GROUP BY ALL) AS p
JOIN roster AS r ON r.associate_id = p.associate_id
WHERE r.hired_on IS NOT NULL
GROUP BY 1
