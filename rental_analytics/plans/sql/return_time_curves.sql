-- Share of copies still out after each day on which copies came back, by loan period.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental) WHERE rn = 1
), loans AS (
    SELECT f.rental_duration, coalesce(r.return_date <= TIMESTAMP '2007-01-01', false) AS back,
           date_diff('microsecond', r.rental_date,
                     CASE WHEN r.return_date <= TIMESTAMP '2007-01-01' THEN r.return_date ELSE TIMESTAMP '2007-01-01' END) // 86400000000 AS day
    FROM cur r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
    WHERE r.rental_date < TIMESTAMP '2007-01-01' AND (r.return_date IS NULL OR r.return_date >= r.rental_date)
), days AS (
    SELECT d.rental_duration, d.day,
           (SELECT count(*) FROM loans l WHERE l.rental_duration = d.rental_duration AND l.day >= d.day) AS at_risk,
           (SELECT count(*) FROM loans l WHERE l.rental_duration = d.rental_duration AND l.day = d.day AND l.back) AS returned
    FROM (SELECT DISTINCT rental_duration, day FROM loans WHERE back) d
)
SELECT rental_duration, CAST(day AS INTEGER) AS day, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY rental_duration ORDER BY day) AS still_out
FROM days
