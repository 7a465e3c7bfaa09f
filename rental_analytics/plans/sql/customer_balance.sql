-- Balance per customer at 2006-01-01: fees plus late fees minus payments.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), charged AS (
    SELECT r.customer_id, f.rental_rate,
           CASE WHEN r.return_date IS NOT NULL
                 AND date_diff('microsecond', r.rental_date, r.return_date) > f.rental_duration * 86400000000
                THEN (date_diff('microsecond', r.rental_date, r.return_date) - f.rental_duration * 86400000000)
                     // 86400000000
                ELSE 0 END AS late
    FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
    WHERE r.rental_date <= TIMESTAMP '2006-01-01 00:00:00'
), owed AS (
    SELECT customer_id, sum(rental_rate) + sum(late) AS owed FROM charged GROUP BY 1
), paid AS (
    SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment)
    WHERE payment_date <= TIMESTAMP '2006-01-01 00:00:00' GROUP BY 1
)
SELECT c.customer_id, CAST(coalesce(o.owed, 0) - coalesce(p.paid, 0) AS DECIMAL(18, 2)) AS balance
FROM patron c LEFT JOIN owed o ON c.customer_id = o.customer_id LEFT JOIN paid p ON c.customer_id = p.customer_id
