-- Total payments per film category.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
)
SELECT k.name AS category, CAST(sum(p.amount) AS DECIMAL(18, 2)) AS total_sales
FROM (SELECT DISTINCT * FROM payment) p
JOIN cur r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN film f ON i.film_id = f.film_id
JOIN film_category fc ON f.film_id = fc.film_id
JOIN category k ON fc.category_id = k.category_id
GROUP BY 1 ORDER BY 2 DESC
