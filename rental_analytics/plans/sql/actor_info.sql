-- Per actor, the titles of the actor's films grouped by category.
WITH entries AS (
    SELECT fa.actor_id, k.name || ': ' || string_agg(f.title, ', ' ORDER BY f.title) AS entry
    FROM film_actor fa
    JOIN film f ON fa.film_id = f.film_id
    JOIN film_category fc ON f.film_id = fc.film_id
    JOIN category k ON fc.category_id = k.category_id
    GROUP BY fa.actor_id, k.category_id, k.name
), info AS (
    SELECT actor_id, string_agg(entry, ', ' ORDER BY entry) AS film_info FROM (SELECT DISTINCT actor_id, entry FROM entries)
    GROUP BY 1
)
SELECT a.actor_id, a.first_name, a.last_name, i.film_info FROM actor a LEFT JOIN info i ON a.actor_id = i.actor_id
