-- Vehicles with kept rows under at least two deals, one row per vehicle and deal.
SELECT upper(trim(stock_no)) AS stock_no, deal_id, min(sale_date) AS sale_date,
       CAST(sum(credit) AS DECIMAL(18,2)) AS credit, count(*) OVER (PARTITION BY upper(trim(stock_no))) AS n_deals
FROM clean_deals WHERE trim(stock_no) <> ''
GROUP BY upper(trim(stock_no)), deal_id
QUALIFY n_deals > 1
