-- Associates whose credit cannot reach a named team board.
SELECT associate_id, issue, n_rows, credit FROM (
    SELECT d.associate_id,
           CASE WHEN r.associate_id IS NULL THEN 'not_on_roster'
                WHEN nullif(upper(trim(r.team_code)), '') IS NULL THEN 'no_team'
                WHEN NOT EXISTS (SELECT 1 FROM teams AS t
                                 WHERE t.team_code = upper(trim(r.team_code))) THEN 'unknown_team'
           END AS issue,
           CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(d.credit) AS DECIMAL(18,2)) AS credit
    FROM clean_deals AS d LEFT JOIN roster AS r ON r.associate_id = d.associate_id
    GROUP BY ALL
) WHERE issue IS NOT NULL
