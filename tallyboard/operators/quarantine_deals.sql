-- Rejected feed rows with the first failing check: rows without an
-- associate, and latest versions that fail validation (reversals excluded).
SELECT DISTINCT *, 'missing_associate' AS reason FROM deals WHERE associate_id IS NULL
UNION ALL
SELECT deal_id, sale_date, associate_id, location, make, is_used, credit, products, stock_no,
       remarks, received_at,
       CASE WHEN sale_date IS NULL THEN 'missing_date'
            WHEN nullif(trim(location), '') IS NULL THEN 'missing_location'
            WHEN is_used IS NULL THEN 'missing_used'
            WHEN credit IS NULL THEN 'missing_credit'
            ELSE 'bad_credit' END AS reason
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY deal_id, associate_id
               ORDER BY received_at DESC, sale_date DESC NULLS LAST, location DESC NULLS LAST,
                        make DESC NULLS LAST, is_used DESC NULLS LAST, credit DESC NULLS LAST,
                        products DESC NULLS LAST, stock_no DESC NULLS LAST,
                        remarks DESC NULLS LAST) AS version_rank
    FROM deals
    WHERE associate_id IS NOT NULL
) AS versions
WHERE version_rank = 1
  AND NOT coalesce(credit < 0, FALSE)
  AND (sale_date IS NULL OR nullif(trim(location), '') IS NULL OR is_used IS NULL
       OR credit IS NULL OR credit = 0 OR credit > 1)
