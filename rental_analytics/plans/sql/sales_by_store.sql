-- Total payments per store owning the rented copy.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
)
SELECT a.city || ',' || a.country AS store, m.first_name || ' ' || m.last_name AS manager,
       CAST(sum(p.amount) AS DECIMAL(18, 2)) AS total_sales
FROM (SELECT DISTINCT * FROM payment) p
JOIN cur r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
JOIN store s ON i.store_id = s.store_id
JOIN address a ON s.address_id = a.address_id
JOIN staff m ON s.manager_staff_id = m.staff_id
GROUP BY s.store_id, a.city, a.country, m.first_name, m.last_name
ORDER BY a.country, a.city
