-- The three categories of most of each customer's rentals.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), rental_film AS (
    SELECT r.customer_id, f.film_id
    FROM cur r
    LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
    LEFT JOIN film f ON i.film_id = f.film_id
), fav_categories AS (
    SELECT customer_id, array_agg(category ORDER BY pos) AS favourite_categories FROM (
        SELECT c.customer_id, c.category_id, k.name AS category,
               row_number() OVER (PARTITION BY c.customer_id ORDER BY c.n DESC, c.category_id ASC NULLS LAST) AS pos
        FROM (
            SELECT rf.customer_id, fc.category_id, count(*) AS n
            FROM rental_film rf LEFT JOIN film_category fc ON rf.film_id = fc.film_id
            GROUP BY 1, 2
        ) c LEFT JOIN category k ON c.category_id = k.category_id
    ) WHERE pos <= 3 GROUP BY 1
)
SELECT customer_id, favourite_categories FROM fav_categories
