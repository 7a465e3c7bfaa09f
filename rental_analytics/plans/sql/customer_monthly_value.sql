-- Payments per home-store city, rental month and paying customer, rentals of 2005.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), pay AS (
    SELECT DISTINCT * FROM payment
)
SELECT a.city AS store, strftime(r.rental_date, '%Y-%m') AS yearmonth, p.customer_id,
       CAST(sum(p.amount) AS DECIMAL(18, 2)) AS total_value
FROM pay p
JOIN cur r ON p.rental_id = r.rental_id
LEFT JOIN patron c ON p.customer_id = c.customer_id
LEFT JOIN store s ON c.store_id = s.store_id
LEFT JOIN address a ON s.address_id = a.address_id
WHERE r.rental_date >= TIMESTAMP '2005-01-01 00:00:00' AND r.rental_date < TIMESTAMP '2006-01-01 00:00:00'
GROUP BY 1, 2, 3
