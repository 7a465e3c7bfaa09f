-- Distinct customer and film pairs of current rentals.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), watched AS (
    SELECT DISTINCT r.customer_id, i.film_id FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id
)
SELECT customer_id, film_id FROM watched
