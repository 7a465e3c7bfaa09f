-- Revenue of rentals on days 0 to 29 after each customer's first rental date.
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
), early AS (
    SELECT d.customer_id,
           CAST(sum(CASE WHEN d.rental_date < s.d0 + 30 THEN d.revenue END) AS DECIMAL(18, 2)) AS revenue
    FROM detail d JOIN (SELECT customer_id, min(rental_date) AS d0 FROM detail GROUP BY 1) s USING (customer_id)
    GROUP BY 1
)
SELECT customer_id, revenue FROM early
