-- The three actors in most of each customer's rentals.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), rental_film AS (
    SELECT r.customer_id, f.film_id
    FROM cur r
    LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
    LEFT JOIN film f ON i.film_id = f.film_id
), fav_actors AS (
    SELECT customer_id, array_agg(actor ORDER BY pos) AS favourite_actors FROM (
        SELECT c.customer_id, c.actor_id, a.first_name || ' ' || a.last_name AS actor,
               row_number() OVER (PARTITION BY c.customer_id ORDER BY c.n DESC, c.actor_id ASC NULLS LAST) AS pos
        FROM (
            SELECT rf.customer_id, fa.actor_id, count(*) AS n
            FROM rental_film rf LEFT JOIN film_actor fa ON rf.film_id = fa.film_id
            GROUP BY 1, 2
        ) c LEFT JOIN actor a ON c.actor_id = a.actor_id
    ) WHERE pos <= 3 GROUP BY 1
)
SELECT customer_id, favourite_actors FROM fav_actors
