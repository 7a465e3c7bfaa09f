-- All-time rentals per film.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), pop AS (
    SELECT f.film_id, count(*) AS film_rentals
    FROM cur r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id LEFT JOIN film f ON i.film_id = f.film_id
    GROUP BY 1
)
SELECT film_id, film_rentals FROM pop
