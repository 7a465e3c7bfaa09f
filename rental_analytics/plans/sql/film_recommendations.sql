-- Ten recommendations per customer from the full customer x film product.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), pop AS (
    SELECT f.film_id, count(*) AS film_rentals
    FROM cur r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id LEFT JOIN film f ON i.film_id = f.film_id
    GROUP BY 1
), watched AS (
    SELECT DISTINCT r.customer_id, i.film_id FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id
), aff AS (
    SELECT customer_id, category_id, n AS rentals, rank() OVER (PARTITION BY customer_id ORDER BY n DESC) AS rnk FROM (
        SELECT r.customer_id, fc.category_id, count(*) AS n
        FROM cur r
        LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
        LEFT JOIN film f ON i.film_id = f.film_id
        LEFT JOIN film_category fc ON f.film_id = fc.film_id
        GROUP BY 1, 2
    )
), pairs AS (
    SELECT c.customer_id, c.email AS customer, f.film_id, f.title AS film, fc.category_id, k.name AS category
    FROM patron c CROSS JOIN film f
    LEFT JOIN film_category fc ON f.film_id = fc.film_id
    LEFT JOIN category k ON fc.category_id = k.category_id
), unwatched AS (
    SELECT p.* FROM pairs p
    LEFT JOIN watched w ON p.customer_id = w.customer_id AND p.film_id = w.film_id
    WHERE w.film_id IS NULL
), scored AS (
    SELECT u.*, pop.film_rentals, a.rnk, pop.film_rentals // a.rnk AS weight
    FROM unwatched u
    JOIN aff a ON u.customer_id = a.customer_id AND u.category_id = a.category_id
    JOIN pop ON u.film_id = pop.film_id
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY weight DESC, film_rentals DESC, film_id, category_id) AS pos
    FROM scored
)
SELECT customer_id, customer, pos AS recommendation, film, category FROM ranked WHERE pos <= 10
