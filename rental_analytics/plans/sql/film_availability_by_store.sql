-- Copies, in-stock and out counts per film and store.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), status AS (
    SELECT i.film_id, i.store_id,
           NOT EXISTS (SELECT 1 FROM cur r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS in_stock
    FROM inventory i
)
SELECT film_id, store_id, count(*) AS copies, count(*) FILTER (WHERE in_stock) AS in_stock,
       count(*) - count(*) FILTER (WHERE in_stock) AS out
FROM status GROUP BY 1, 2
