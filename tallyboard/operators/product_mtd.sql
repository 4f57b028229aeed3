-- Deal rows carrying each product code, per month and associate.
SELECT month, associate_id, product, CAST(count(*) AS BIGINT) AS units
FROM (SELECT month, associate_id, unnest(products) AS product FROM clean_deals)
GROUP BY ALL
