-- The film list with capitalised actor names and no space between first and last name.
WITH names AS (
    SELECT fa.film_id,
           upper(substr(a.first_name, 1, 1)) || lower(substr(a.first_name, 2))
           || upper(substr(a.last_name, 1, 1)) || lower(substr(a.last_name, 2)) AS actor
    FROM film_actor fa JOIN actor a ON fa.actor_id = a.actor_id
), cast_text AS (
    SELECT film_id, string_agg(actor, ', ' ORDER BY actor) AS actors FROM names GROUP BY 1
)
SELECT f.film_id AS fid, f.title, f.description, k.name AS category, f.rental_rate AS price, f.length, f.rating,
       c.actors
FROM film f
JOIN film_category fc ON f.film_id = fc.film_id
JOIN category k ON fc.category_id = k.category_id
JOIN cast_text c ON f.film_id = c.film_id
