-- Deal rows per (month, store, associate, category) on each day of the month;
-- days the month lacks are NULL, the others count rows (0 without sales).
SELECT c.month, c.location, c.associate_id, r.first_name, r.last_name, c.category,
       c.day1, c.day2, c.day3, c.day4, c.day5, c.day6, c.day7, c.day8, c.day9, c.day10, c.day11, c.day12, c.day13, c.day14, c.day15, c.day16, c.day17, c.day18, c.day19, c.day20, c.day21, c.day22, c.day23, c.day24, c.day25, c.day26, c.day27, c.day28, c.day29, c.day30, c.day31,
       c.mtd
FROM (
    SELECT month, location, associate_id, category,
       CASE WHEN 1 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 1) AS INTEGER) END AS day1,
       CASE WHEN 2 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 2) AS INTEGER) END AS day2,
       CASE WHEN 3 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 3) AS INTEGER) END AS day3,
       CASE WHEN 4 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 4) AS INTEGER) END AS day4,
       CASE WHEN 5 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 5) AS INTEGER) END AS day5,
       CASE WHEN 6 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 6) AS INTEGER) END AS day6,
       CASE WHEN 7 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 7) AS INTEGER) END AS day7,
       CASE WHEN 8 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 8) AS INTEGER) END AS day8,
       CASE WHEN 9 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 9) AS INTEGER) END AS day9,
       CASE WHEN 10 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 10) AS INTEGER) END AS day10,
       CASE WHEN 11 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 11) AS INTEGER) END AS day11,
       CASE WHEN 12 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 12) AS INTEGER) END AS day12,
       CASE WHEN 13 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 13) AS INTEGER) END AS day13,
       CASE WHEN 14 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 14) AS INTEGER) END AS day14,
       CASE WHEN 15 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 15) AS INTEGER) END AS day15,
       CASE WHEN 16 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 16) AS INTEGER) END AS day16,
       CASE WHEN 17 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 17) AS INTEGER) END AS day17,
       CASE WHEN 18 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 18) AS INTEGER) END AS day18,
       CASE WHEN 19 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 19) AS INTEGER) END AS day19,
       CASE WHEN 20 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 20) AS INTEGER) END AS day20,
       CASE WHEN 21 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 21) AS INTEGER) END AS day21,
       CASE WHEN 22 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 22) AS INTEGER) END AS day22,
       CASE WHEN 23 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 23) AS INTEGER) END AS day23,
       CASE WHEN 24 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 24) AS INTEGER) END AS day24,
       CASE WHEN 25 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 25) AS INTEGER) END AS day25,
       CASE WHEN 26 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 26) AS INTEGER) END AS day26,
       CASE WHEN 27 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 27) AS INTEGER) END AS day27,
       CASE WHEN 28 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 28) AS INTEGER) END AS day28,
       CASE WHEN 29 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 29) AS INTEGER) END AS day29,
       CASE WHEN 30 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 30) AS INTEGER) END AS day30,
       CASE WHEN 31 <= day(last_day(month)) THEN CAST(count(*) FILTER (WHERE day(sale_date) = 31) AS INTEGER) END AS day31,
           CAST(count(*) AS INTEGER) AS mtd
    FROM (SELECT *, CASE WHEN is_used THEN 'USED' ELSE make END AS category FROM clean_deals)
    GROUP BY month, location, associate_id, category
) AS c
LEFT JOIN roster AS r ON r.associate_id = c.associate_id
