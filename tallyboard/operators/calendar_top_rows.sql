-- The first three calendar rows of every month, over all stores and per store.
SELECT month, scope, CAST(pos AS INTEGER) AS pos, location, associate_id, category, mtd FROM (
    SELECT *, row_number() OVER (PARTITION BY month, scope
                                 ORDER BY mtd DESC NULLS LAST, associate_id, location,
                                          category NULLS FIRST) AS pos
    FROM (SELECT *, '' AS scope FROM calendar UNION ALL SELECT *, location AS scope FROM calendar)
) WHERE pos <= 3
