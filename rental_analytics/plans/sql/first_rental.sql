-- Titles rented at each customer's earliest rental timestamp.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), pay AS (
    SELECT DISTINCT * FROM payment
), detail AS (
    SELECT r.customer_id, r.rental_id, p.payment_id, CAST(r.rental_date AS DATE) AS rental_date,
           r.rental_date AS rental_datetime, p.amount AS revenue, f.title AS film_name
    FROM cur r
    LEFT JOIN pay p ON p.rental_id = r.rental_id
    LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
    LEFT JOIN film f ON i.film_id = f.film_id
), edges AS (
    SELECT d.customer_id,
           array_agg(d.film_name ORDER BY d.film_name NULLS LAST) FILTER (WHERE d.rental_datetime = b.first_ts) AS first_rental,
           array_agg(d.film_name ORDER BY d.film_name NULLS LAST) FILTER (WHERE d.rental_datetime = b.last_ts) AS last_rental,
           b.first_ts, b.last_ts, CAST(sum(d.revenue) AS DECIMAL(18, 2)) AS lifetime
    FROM detail d
    JOIN (SELECT customer_id, min(rental_datetime) AS first_ts, max(rental_datetime) AS last_ts FROM detail GROUP BY 1) b
      USING (customer_id)
    GROUP BY d.customer_id, b.first_ts, b.last_ts
)
SELECT customer_id, first_rental FROM edges
