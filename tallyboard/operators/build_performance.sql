-- The monthly performance relation: vehicle and add-on rows with names,
-- team, vehicle total and competition ranks within (month, team).
SELECT r.month, r.team_code, t.team_name, r.associate_id, r.first_name, r.last_name,
       c.category, c.mtd, r.rank_all, r.rank_new, r.rank_used, r.personal_total
FROM (
    SELECT month, associate_id, CASE WHEN is_used THEN 'USED' ELSE make END AS category,
           CAST(sum(credit) AS DECIMAL(18,2)) AS mtd
    FROM clean_deals GROUP BY ALL
    UNION ALL
    SELECT month, associate_id, product, CAST(count(*) AS DECIMAL(18,2))
    FROM (SELECT month, associate_id, unnest(products) AS product FROM clean_deals)
    WHERE product IN ('BPP', 'ZURICH')
    GROUP BY ALL
) AS c
JOIN (
    SELECT p.*, ro.first_name, ro.last_name, ro.team_code,
           CAST(rank() OVER (PARTITION BY p.month, ro.team_code ORDER BY p.personal_total DESC) AS INTEGER) AS rank_all,
           CAST(CASE WHEN p.new_total > 0 THEN rank() OVER (PARTITION BY p.month, ro.team_code ORDER BY p.new_total DESC) ELSE 0 END AS INTEGER) AS rank_new,
           CAST(CASE WHEN p.used_total > 0 THEN rank() OVER (PARTITION BY p.month, ro.team_code ORDER BY p.used_total DESC) ELSE 0 END AS INTEGER) AS rank_used
    FROM (
        SELECT month, associate_id,
               CAST(sum(credit) AS DECIMAL(18,2)) AS personal_total,
               CAST(coalesce(sum(credit) FILTER (WHERE NOT is_used), 0) AS DECIMAL(18,2)) AS new_total,
               CAST(coalesce(sum(credit) FILTER (WHERE is_used), 0) AS DECIMAL(18,2)) AS used_total
        FROM clean_deals GROUP BY ALL
    ) AS p
    LEFT JOIN (SELECT associate_id, first_name, last_name,
                      nullif(upper(trim(team_code)), '') AS team_code FROM roster) AS ro
      ON ro.associate_id = p.associate_id
) AS r ON r.month = c.month AND r.associate_id = c.associate_id
LEFT JOIN (SELECT DISTINCT team_code, trim(team_name) AS team_name FROM teams) AS t
  ON t.team_code = r.team_code
