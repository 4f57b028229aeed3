-- Position of every shown row on its (month, team, status mode) board.
SELECT month, team_code, status_mode,
       CAST(row_number() OVER (PARTITION BY month, team_code, status_mode
                               ORDER BY board_rank, associate_id, category NULLS FIRST) AS INTEGER) AS pos,
       associate_id, category, board_rank
FROM status_rows
