-- The customer of each copy's latest open rental, or NULL.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), open AS (
    SELECT inventory_id, customer_id,
           row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) AS pos
    FROM cur WHERE return_date IS NULL
)
SELECT i.inventory_id, o.customer_id FROM inventory i LEFT JOIN open o ON i.inventory_id = o.inventory_id AND o.pos = 1
