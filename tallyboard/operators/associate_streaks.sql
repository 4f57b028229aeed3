-- Selling days and the longest run of consecutive selling days per associate and month.
WITH days AS (SELECT DISTINCT month, associate_id, sale_date FROM clean_deals),
runs AS (
    SELECT month, associate_id, count(*) AS len, min(sale_date) AS start
    FROM (SELECT *, sale_date - CAST(row_number() OVER (PARTITION BY month, associate_id ORDER BY sale_date) AS INTEGER) AS grp
          FROM days)
    GROUP BY month, associate_id, grp
)
SELECT month, associate_id, CAST(sum(len) AS INTEGER) AS selling_days, CAST(max(len) AS INTEGER) AS longest_run,
       arg_min(start, (-len, start)) AS run_start
FROM runs GROUP BY month, associate_id
