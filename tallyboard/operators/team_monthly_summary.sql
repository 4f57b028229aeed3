-- Monthly per-team activity, credit split, deal rows and add-on units.
SELECT d.month, r.team_code, t.team_name,
       CAST(count(DISTINCT d.associate_id) AS BIGINT) AS associates,
       CAST(sum(d.credit) AS DECIMAL(18,2)) AS total,
       CAST(coalesce(sum(d.credit) FILTER (WHERE NOT d.is_used), 0) AS DECIMAL(18,2)) AS new_credit,
       CAST(coalesce(sum(d.credit) FILTER (WHERE d.is_used), 0) AS DECIMAL(18,2)) AS used_credit,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE list_contains(d.products, 'BPP')) AS BIGINT) AS bpp_units,
       CAST(count(*) FILTER (WHERE list_contains(d.products, 'ZURICH')) AS BIGINT) AS zurich_units
FROM clean_deals AS d
LEFT JOIN (SELECT associate_id, nullif(upper(trim(team_code)), '') AS team_code FROM roster) AS r
  ON r.associate_id = d.associate_id
LEFT JOIN (SELECT DISTINCT team_code, trim(team_name) AS team_name FROM teams) AS t
  ON t.team_code = r.team_code
GROUP BY ALL
