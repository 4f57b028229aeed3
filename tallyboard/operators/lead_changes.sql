-- Days with a new leader: every team member's credit through each selling day of the team, compared in full.
WITH credits AS (
    SELECT c.month, c.associate_id, c.sale_date, c.credit, nullif(upper(trim(r.team_code)), '') AS team_code
    FROM clean_deals AS c LEFT JOIN roster AS r ON r.associate_id = c.associate_id
),
days AS (SELECT DISTINCT month, team_code, sale_date FROM credits),
standings AS (
    SELECT d.month, d.team_code, d.sale_date, c.associate_id, CAST(sum(c.credit) AS DECIMAL(18,2)) AS mtd_credit
    FROM days AS d JOIN credits AS c
      ON c.month = d.month AND c.team_code IS NOT DISTINCT FROM d.team_code AND c.sale_date <= d.sale_date
    GROUP BY ALL
),
leaders AS (
    SELECT * FROM standings
    QUALIFY row_number() OVER (PARTITION BY month, team_code, sale_date ORDER BY mtd_credit DESC, associate_id) = 1
)
SELECT month, team_code, sale_date, associate_id, mtd_credit,
       lag(associate_id) OVER (PARTITION BY month, team_code ORDER BY sale_date) AS prev_associate_id
FROM leaders
QUALIFY associate_id IS DISTINCT FROM prev_associate_id
