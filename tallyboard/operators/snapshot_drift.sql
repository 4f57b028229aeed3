-- Stored and current figures of every month with a performance build; the feed is cleaned anew for each build.
WITH builds AS (SELECT month, max(built_at) AS built_at FROM build_log WHERE kind = 'performance' GROUP BY month),
views AS (
    SELECT month, built_at, 'stored' AS view, built_at AS until FROM builds
    UNION ALL SELECT month, built_at, 'current', TIMESTAMP '9999-12-31' FROM builds
),
latest AS (
    SELECT v.month, v.built_at, v.view, d.*
    FROM views AS v JOIN deals AS d ON d.received_at <= v.until AND d.associate_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY v.month, v.view, d.deal_id, d.associate_id
        ORDER BY received_at DESC, sale_date DESC NULLS LAST, location DESC NULLS LAST, make DESC NULLS LAST,
                 is_used DESC NULLS LAST, credit DESC NULLS LAST, products DESC NULLS LAST, stock_no DESC NULLS LAST) = 1
),
valid AS (
    SELECT * FROM latest
    WHERE date_trunc('month', sale_date) = month AND nullif(trim(location), '') IS NOT NULL
      AND is_used IS NOT NULL AND credit > 0 AND credit <= 1
),
figures AS (
    SELECT month, built_at, view, associate_id, CASE WHEN is_used THEN 'USED' ELSE nullif(upper(trim(make)), '') END AS category,
           CAST(credit AS DECIMAL(18,2)) AS mtd
    FROM valid
    UNION ALL
    SELECT month, built_at, view, associate_id, code, 1
    FROM valid, (VALUES ('BPP'), ('ZURICH')) AS addons(code)
    WHERE list_contains(list_transform(products, lambda p: upper(trim(p))), code)
)
SELECT month, associate_id, category, built_at,
       CAST(sum(mtd) FILTER (WHERE view = 'stored') AS DECIMAL(18,2)) AS stored_mtd,
       CAST(sum(mtd) FILTER (WHERE view = 'current') AS DECIMAL(18,2)) AS current_mtd
FROM figures GROUP BY month, associate_id, category, built_at
HAVING stored_mtd IS DISTINCT FROM current_mtd
