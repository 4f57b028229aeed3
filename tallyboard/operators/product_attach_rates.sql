-- Share of each team's deal rows carrying each product, by month.
WITH rows_team AS (
    SELECT d.*, r.team_code
    FROM clean_deals AS d
    LEFT JOIN (SELECT associate_id, nullif(upper(trim(team_code)), '') AS team_code FROM roster) AS r
      ON r.associate_id = d.associate_id
), totals AS (
    SELECT month, team_code, count(*) AS n_rows FROM rows_team GROUP BY ALL
), carried AS (
    SELECT month, team_code, product, count(*) AS with_product
    FROM (SELECT month, team_code, unnest(products) AS product FROM rows_team)
    GROUP BY ALL
)
SELECT c.month, c.team_code, c.product, CAST(c.with_product AS BIGINT) AS with_product,
       CAST(t.n_rows AS BIGINT) AS n_rows, c.with_product / t.n_rows AS attach_rate
FROM carried AS c JOIN totals AS t
  ON t.month = c.month AND t.team_code IS NOT DISTINCT FROM c.team_code
