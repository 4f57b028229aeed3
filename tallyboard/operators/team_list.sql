-- Team codes and trimmed names offered in the board pickers.
SELECT DISTINCT team_code, trim(team_name) AS team_name FROM teams
