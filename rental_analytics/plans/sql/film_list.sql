-- One row per film and category with the cast as one text.
WITH cast_text AS (
    SELECT fa.film_id, string_agg(a.first_name || ' ' || a.last_name, ', ' ORDER BY a.first_name || ' ' || a.last_name) AS actors
    FROM film_actor fa JOIN actor a ON fa.actor_id = a.actor_id GROUP BY 1
)
SELECT f.film_id AS fid, f.title, f.description, k.name AS category, f.rental_rate AS price, f.length, f.rating,
       c.actors
FROM film f
JOIN film_category fc ON f.film_id = fc.film_id
JOIN category k ON fc.category_id = k.category_id
JOIN cast_text c ON f.film_id = c.film_id
