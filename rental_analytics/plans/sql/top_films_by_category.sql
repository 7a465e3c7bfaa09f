-- Ten most rented titles per category in the first half of 2005.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), counted AS (
    SELECT c.name AS category, f.title AS film, count(*) AS number_of_rentals
    FROM cur r
    LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
    LEFT JOIN film f ON i.film_id = f.film_id
    LEFT JOIN film_category fc ON f.film_id = fc.film_id
    LEFT JOIN category c ON fc.category_id = c.category_id
    WHERE r.rental_date >= TIMESTAMP '2005-01-01 00:00:00' AND r.rental_date < TIMESTAMP '2005-07-01 00:00:00'
    GROUP BY 1, 2
)
SELECT category, film, number_of_rentals FROM (
    SELECT *, row_number() OVER (
        PARTITION BY category ORDER BY number_of_rentals DESC, film ASC NULLS LAST) AS pos
    FROM counted
) WHERE pos <= 10
ORDER BY category NULLS LAST, number_of_rentals DESC, film NULLS LAST
