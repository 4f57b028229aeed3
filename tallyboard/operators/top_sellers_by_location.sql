-- The ten associates with the most credit at each store and month.
SELECT month, location, CAST(place AS INTEGER) AS place, associate_id, credit FROM (
    SELECT month, location, associate_id, credit,
           row_number() OVER (PARTITION BY month, location ORDER BY credit DESC, associate_id) AS place
    FROM (SELECT month, location, associate_id, CAST(sum(credit) AS DECIMAL(18,2)) AS credit
          FROM clean_deals GROUP BY ALL)
) WHERE place <= 10
