-- Rows each status mode shows, with the rank that orders them.
SELECT month, team_code, 'new' AS status_mode, associate_id, category, rank_new AS board_rank, mtd
FROM performance WHERE category IS DISTINCT FROM 'USED' AND rank_new > 0
UNION ALL
SELECT month, team_code, 'used', associate_id, category, rank_used, mtd
FROM performance WHERE category = 'USED' AND rank_used > 0
UNION ALL
SELECT month, team_code, 'all', associate_id, category, rank_all, mtd FROM performance
