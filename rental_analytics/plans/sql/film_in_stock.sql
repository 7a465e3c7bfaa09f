-- Copies available to rent.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
)
SELECT i.film_id, i.store_id, i.inventory_id FROM inventory i
WHERE i.inventory_id NOT IN (SELECT inventory_id FROM cur WHERE return_date IS NULL)
