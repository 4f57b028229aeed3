-- Deals whose kept shares do not add up to one unit.
SELECT deal_id, CAST(count(*) AS BIGINT) AS n_credited, CAST(sum(credit) AS DECIMAL(18,2)) AS credit_sum
FROM clean_deals GROUP BY deal_id HAVING sum(credit) <> 1
