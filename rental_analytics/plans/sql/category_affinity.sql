-- Each customer's categories ranked by rental count, ties sharing a rank.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), aff AS (
    SELECT customer_id, category_id, n AS rentals, rank() OVER (PARTITION BY customer_id ORDER BY n DESC) AS rnk FROM (
        SELECT r.customer_id, fc.category_id, count(*) AS n
        FROM cur r
        LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
        LEFT JOIN film f ON i.film_id = f.film_id
        LEFT JOIN film_category fc ON f.film_id = fc.film_id
        GROUP BY 1, 2
    )
)
SELECT customer_id, category_id, rentals, rnk FROM aff
