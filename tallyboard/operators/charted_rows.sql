-- Performance rows with each chart board's slot for their category.
SELECT p.month, p.team_code, p.associate_id, p.category, s.board, s.slot, p.mtd
FROM performance AS p JOIN (SELECT DISTINCT board, category, slot FROM slot_map) AS s
  ON s.category = p.category
