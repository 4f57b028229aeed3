-- Change of each associate's overall team rank against the previous month.
SELECT a.month, a.associate_id, a.team_code, a.rank_all, p.rank_all AS prev_rank_all,
       CAST(p.rank_all - a.rank_all AS INTEGER) AS change
FROM team_ranks AS a
LEFT JOIN team_ranks AS p ON p.associate_id = a.associate_id AND p.month = a.month - INTERVAL 1 MONTH
