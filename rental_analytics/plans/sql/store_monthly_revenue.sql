-- Payments per store owning the rented copy and month of payment.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
)
SELECT i.store_id, strftime(p.payment_date, '%Y-%m') AS month, count(*) AS payments,
       CAST(sum(p.amount) AS DECIMAL(18, 2)) AS total_sales
FROM (SELECT DISTINCT * FROM payment) p
JOIN cur r ON p.rental_id = r.rental_id
JOIN inventory i ON r.inventory_id = i.inventory_id
GROUP BY 1, 2
