-- Rentals per actor and month of the rental date, once per distinct actor of the film.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), cast_members AS (
    SELECT DISTINCT actor_id, film_id FROM film_actor
)
SELECT fa.actor_id, strftime(r.rental_date, '%Y-%m') AS month, count(*) AS rentals
FROM cur r
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN cast_members fa ON fa.film_id = i.film_id
WHERE r.rental_date IS NOT NULL
GROUP BY 1, 2
