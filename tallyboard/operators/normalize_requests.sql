-- Clean board parameters of every request.
SELECT request_id, board, today, team_code, status_mode, requested_month,
       CAST(date_trunc('month', today - INTERVAL 20 DAY) AS DATE) AS fallback_month,
       date_trunc('month', requested_month) = date_trunc('month', today) AS is_live
FROM (
    SELECT request_id, board, CAST(timezone('UTC', asked_at) AS DATE) AS today,
           upper(trim(CASE WHEN team IS NULL OR team = '' THEN 'GASL03' ELSE team END)) AS team_code,
           CASE status WHEN 'n' THEN 'new' WHEN 'u' THEN 'used' ELSE 'all' END AS status_mode,
           CAST(date_trunc('month', coalesce(
               CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}') THEN try_strptime(dt, '%Y-%m')
                    WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dt, '%Y-%m-%d') END,
               CAST(timezone('UTC', asked_at) AS DATE))) AS DATE) AS requested_month
    FROM board_requests
)
