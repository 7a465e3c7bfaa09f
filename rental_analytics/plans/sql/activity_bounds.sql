-- First and last rental date and timestamp per rental customer id.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
)
SELECT customer_id, CAST(min(rental_date) AS DATE) AS first_rental_date, CAST(max(rental_date) AS DATE) AS last_rental_date,
       min(rental_date) AS first_rental_datetime, max(rental_date) AS last_rental_datetime
FROM cur GROUP BY 1
