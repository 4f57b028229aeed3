-- Competition ranks of every associate within (month, roster team).
SELECT p.month, p.associate_id, r.team_code, p.personal_total,
       CAST(rank() OVER (PARTITION BY p.month, r.team_code ORDER BY p.personal_total DESC) AS INTEGER) AS rank_all,
       CAST(CASE WHEN p.new_total > 0 THEN rank() OVER (PARTITION BY p.month, r.team_code ORDER BY p.new_total DESC) ELSE 0 END AS INTEGER) AS rank_new,
       CAST(CASE WHEN p.used_total > 0 THEN rank() OVER (PARTITION BY p.month, r.team_code ORDER BY p.used_total DESC) ELSE 0 END AS INTEGER) AS rank_used
FROM (
    SELECT month, associate_id,
           CAST(sum(credit) AS DECIMAL(18,2)) AS personal_total,
           coalesce(sum(credit) FILTER (WHERE NOT is_used), 0) AS new_total,
           coalesce(sum(credit) FILTER (WHERE is_used), 0) AS used_total
    FROM clean_deals GROUP BY ALL
) AS p
LEFT JOIN (SELECT associate_id, nullif(upper(trim(team_code)), '') AS team_code FROM roster) AS r
  ON r.associate_id = p.associate_id
