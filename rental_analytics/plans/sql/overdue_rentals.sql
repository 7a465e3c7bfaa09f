-- Copies out at 2006-01-01 held longer than their film's rental duration, with whole days overdue.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), held AS (
    SELECT r.rental_id, i.store_id, r.customer_id, f.title AS film, r.rental_date,
           date_diff('microsecond', r.rental_date, TIMESTAMP '2006-01-01 00:00:00')
               - f.rental_duration * 86400000000 AS overdue
    FROM cur r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film f ON i.film_id = f.film_id
    WHERE r.rental_date <= TIMESTAMP '2006-01-01 00:00:00'
      AND (r.return_date IS NULL OR r.return_date > TIMESTAMP '2006-01-01 00:00:00')
)
SELECT * EXCLUDE overdue, CAST(overdue // 86400000000 AS INTEGER) AS days_overdue FROM held WHERE overdue > 0
