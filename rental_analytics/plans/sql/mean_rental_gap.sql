-- Mean time between distinct rental timestamps, by consecutive differences.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), gaps AS (
    SELECT customer_id, count(gap) AS gaps, sum(gap) AS span FROM (
        SELECT customer_id,
               date_diff('microsecond', lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date), rental_date) AS gap
        FROM (SELECT DISTINCT customer_id, rental_date FROM cur)
    ) GROUP BY 1
)
SELECT customer_id,
       CASE WHEN gaps > 0 THEN CAST(span AS DOUBLE) / gaps / 1e6 END AS avg_seconds,
       CASE WHEN gaps > 0 THEN CAST((2 * span + gaps * 86400000000) // (2 * gaps * 86400000000) AS INTEGER) END AS avg_days
FROM gaps
