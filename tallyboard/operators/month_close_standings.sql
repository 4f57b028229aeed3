-- Standings at each month's close and at the end: the whole feed is cleaned anew for every month and view.
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', sale_date) AS DATE) AS month FROM deals WHERE sale_date IS NOT NULL),
views AS (
    SELECT month, 'close' AS view, last_day(month) AS until FROM months
    UNION ALL SELECT month, 'final', DATE '9999-12-31' FROM months
),
latest AS (
    SELECT v.month, v.view, d.*
    FROM views AS v JOIN deals AS d ON CAST(d.received_at AS DATE) <= v.until AND d.associate_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY v.month, v.view, d.deal_id, d.associate_id
        ORDER BY received_at DESC, sale_date DESC NULLS LAST, location DESC NULLS LAST, make DESC NULLS LAST,
                 is_used DESC NULLS LAST, credit DESC NULLS LAST, products DESC NULLS LAST, stock_no DESC NULLS LAST) = 1
),
totals AS (
    SELECT l.month, l.view, l.associate_id, nullif(upper(trim(r.team_code)), '') AS team_code,
           CAST(sum(l.credit) AS DECIMAL(18,2)) AS total
    FROM latest AS l LEFT JOIN roster AS r ON r.associate_id = l.associate_id
    WHERE date_trunc('month', l.sale_date) = l.month AND nullif(trim(l.location), '') IS NOT NULL
      AND l.is_used IS NOT NULL AND l.credit > 0 AND l.credit <= 1
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY month, view, team_code ORDER BY total DESC) AS INTEGER) AS place FROM totals
)
SELECT month, associate_id, team_code,
       max(total) FILTER (WHERE view = 'close') AS close_total, max(place) FILTER (WHERE view = 'close') AS close_rank,
       max(total) FILTER (WHERE view = 'final') AS final_total, max(place) FILTER (WHERE view = 'final') AS final_rank,
       coalesce(final_total, 0) - coalesce(close_total, 0) AS credit_change, close_rank - final_rank AS rank_change
FROM ranked GROUP BY month, associate_id, team_code
