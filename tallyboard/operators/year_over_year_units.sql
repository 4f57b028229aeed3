-- Each team's monthly credit against the same month a year earlier.
WITH team AS (
    SELECT d.month, r.team_code, CAST(sum(d.credit) AS DECIMAL(18,2)) AS credit
    FROM clean_deals AS d
    LEFT JOIN (SELECT associate_id, nullif(upper(trim(team_code)), '') AS team_code FROM roster) AS r
      ON r.associate_id = d.associate_id
    GROUP BY ALL
)
SELECT a.month, a.team_code, a.credit, p.credit AS prior_credit,
       CASE WHEN p.credit <> 0 THEN CAST(a.credit AS DOUBLE) / CAST(p.credit AS DOUBLE) - 1 END AS growth
FROM team AS a LEFT JOIN team AS p
  ON p.month = a.month - INTERVAL 1 YEAR AND p.team_code IS NOT DISTINCT FROM a.team_code
