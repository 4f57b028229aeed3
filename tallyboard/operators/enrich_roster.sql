-- Every clean deal row with roster names, cleaned team code and team name.
SELECT d.deal_id, d.associate_id, d.month, r.first_name, r.last_name,
       nullif(upper(trim(r.team_code)), '') AS team_code, t.team_name,
       r.associate_id IS NOT NULL AS on_roster
FROM clean_deals AS d
LEFT JOIN roster AS r ON r.associate_id = d.associate_id
LEFT JOIN (SELECT DISTINCT team_code, trim(team_name) AS team_name FROM teams) AS t
  ON t.team_code = nullif(upper(trim(r.team_code)), '')
