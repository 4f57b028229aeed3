-- Changes to monthly credit by arrival day: every deal is cleaned anew as of each day it arrived, and every total summed anew.
WITH arrivals AS (
    SELECT DISTINCT deal_id, associate_id, CAST(received_at AS DATE) AS day FROM deals WHERE associate_id IS NOT NULL
),
known AS (
    SELECT a.day, d.*
    FROM arrivals AS a
    JOIN deals AS d ON d.deal_id = a.deal_id AND d.associate_id = a.associate_id AND CAST(d.received_at AS DATE) <= a.day
    QUALIFY row_number() OVER (
        PARTITION BY a.deal_id, a.associate_id, a.day
        ORDER BY received_at DESC, sale_date DESC NULLS LAST, location DESC NULLS LAST, make DESC NULLS LAST,
                 is_used DESC NULLS LAST, credit DESC NULLS LAST, products DESC NULLS LAST, stock_no DESC NULLS LAST) = 1
),
spans AS (SELECT *, lead(day) OVER (PARTITION BY deal_id, associate_id ORDER BY day) AS until FROM known),
clean AS (
    SELECT day, until, CAST(date_trunc('month', sale_date) AS DATE) AS month, associate_id, credit,
           CASE WHEN is_used THEN 'USED' ELSE nullif(upper(trim(make)), '') END AS category
    FROM spans
    WHERE sale_date IS NOT NULL AND nullif(trim(location), '') IS NOT NULL AND is_used IS NOT NULL
      AND credit > 0 AND credit <= 1
),
moments AS (
    SELECT month, associate_id, category, day AS received_date FROM clean
    UNION SELECT month, associate_id, category, until FROM clean WHERE until IS NOT NULL
),
totals AS (
    SELECT m.*, CAST(coalesce(sum(c.credit), 0) AS DECIMAL(18,2)) AS mtd, count(c.credit) AS n_rows
    FROM moments AS m
    LEFT JOIN clean AS c ON c.month = m.month AND c.associate_id = m.associate_id
        AND c.category IS NOT DISTINCT FROM m.category
        AND c.day <= m.received_date AND (c.until IS NULL OR c.until > m.received_date)
    GROUP BY ALL
),
steps AS (
    SELECT *, coalesce(lag(mtd) OVER line, 0) AS mtd_before, coalesce(lag(n_rows) OVER line, 0) AS n_rows_before
    FROM totals WINDOW line AS (PARTITION BY month, associate_id, category ORDER BY received_date)
)
SELECT received_date, month, associate_id, category, mtd_before, mtd AS mtd_after, n_rows_before, n_rows AS n_rows_after
FROM steps WHERE mtd <> mtd_before OR n_rows <> n_rows_before
