-- Rentals without a payment dated within 14 days, once the feeds are past that.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental) WHERE rn = 1
)
SELECT rental_id, customer_id, rental_date FROM cur
WHERE rental_date + INTERVAL 14 DAY < (SELECT greatest((SELECT max(rental_date) FROM rental), (SELECT max(payment_date) FROM payment)))
  AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = cur.rental_id AND p.payment_date <= cur.rental_date + INTERVAL 14 DAY)
