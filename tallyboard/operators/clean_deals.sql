-- Clean credited deals: the latest version of each (deal_id, associate_id)
-- that passes validation, with normalised store, make and product codes.
-- Versions that arrived at the same instant are ordered by their fields,
-- greatest first with NULL lowest, as the Spark job does.
SELECT deal_id, associate_id, sale_date,
       CAST(date_trunc('month', sale_date) AS DATE) AS month,
       upper(trim(location)) AS location,
       nullif(upper(trim(make)), '') AS make,
       is_used, credit,
       list_sort(list_distinct(list_filter(
           list_transform(coalesce(products, []::VARCHAR[]), lambda p: upper(trim(p))),
           lambda p: p IS NOT NULL AND p <> ''))) AS products,
       stock_no, received_at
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
  AND sale_date IS NOT NULL
  AND nullif(trim(location), '') IS NOT NULL
  AND is_used IS NOT NULL
  AND credit IS NOT NULL
  AND credit > 0 AND credit <= 1
