-- How often each board is asked for, with the first and last request.
SELECT board, team_code, status_mode, requested_month, CAST(count(*) AS BIGINT) AS n_requests,
       min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM (
    SELECT board, asked_at,
           upper(trim(CASE WHEN team IS NULL OR team = '' THEN 'GASL03' ELSE team END)) AS team_code,
           CASE status WHEN 'n' THEN 'new' WHEN 'u' THEN 'used' ELSE 'all' END AS status_mode,
           CAST(date_trunc('month', coalesce(
               CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}') THEN try_strptime(dt, '%Y-%m')
                    WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dt, '%Y-%m-%d') END,
               CAST(timezone('UTC', asked_at) AS DATE))) AS DATE) AS requested_month
    FROM board_requests
)
GROUP BY ALL
