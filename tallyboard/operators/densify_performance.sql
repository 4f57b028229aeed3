-- Every associate of a team with every category the team sold that month.
WITH members AS (SELECT DISTINCT month, team_code, associate_id FROM performance),
     cats AS (SELECT DISTINCT month, team_code, category FROM performance)
SELECT m.month, m.team_code, m.associate_id, c.category,
       coalesce(p.mtd, CAST(0 AS DECIMAL(18,2))) AS mtd, p.associate_id IS NULL AS filled
FROM members AS m
JOIN cats AS c ON c.month = m.month AND c.team_code IS NOT DISTINCT FROM m.team_code
LEFT JOIN performance AS p
  ON p.month = m.month AND p.associate_id = m.associate_id AND p.category IS NOT DISTINCT FROM c.category
