-- Lifetime summary per associate.
SELECT associate_id, CAST(count(*) AS BIGINT) AS months_active,
       CAST(sum(personal_total) AS DECIMAL(18,2)) AS total_credit,
       arg_min(month, (-personal_total, month)) AS best_month,
       max(personal_total) AS best_credit, min(rank_all) AS best_rank,
       min(month) AS first_month, max(month) AS last_month
FROM team_ranks GROUP BY associate_id
