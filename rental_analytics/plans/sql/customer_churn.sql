-- Customers whose last rental date is more than 90 days before the feed's last rental date.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), pay AS (
    SELECT DISTINCT * FROM payment
), per_customer AS (
    SELECT r.customer_id, CAST(max(r.rental_date) AS DATE) AS last_rental_date,
           CAST(sum(p.amount) AS DECIMAL(18, 2)) AS lifetime_revenue
    FROM cur r LEFT JOIN pay p ON p.rental_id = r.rental_id
    GROUP BY 1
), feed AS (
    SELECT max(last_rental_date) AS feed_last FROM per_customer
)
SELECT c.customer_id, c.last_rental_date, CAST(f.feed_last - c.last_rental_date AS INTEGER) AS days_since_last_rental,
       c.lifetime_revenue
FROM per_customer c, feed f
WHERE c.customer_id IS NOT NULL AND f.feed_last - c.last_rental_date > 90
