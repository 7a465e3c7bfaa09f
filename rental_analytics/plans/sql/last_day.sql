-- Last day of the month of every current rental.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
)
SELECT rental_id, last_day(rental_date) AS month_end FROM cur
