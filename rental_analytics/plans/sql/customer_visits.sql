-- Visits: runs of a customer's events in one store less than 30 minutes apart.
WITH cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental) WHERE rn = 1
), events AS (
    SELECT customer_id, staff_id, rental_date AS moment, 'rental' AS kind, NULL AS amount FROM cur
    UNION ALL SELECT customer_id, staff_id, return_date, 'return', NULL FROM cur WHERE return_date IS NOT NULL
    UNION ALL SELECT customer_id, staff_id, payment_date, 'payment', amount FROM (SELECT DISTINCT * FROM payment)
), placed AS (SELECT e.*, s.store_id FROM events e LEFT JOIN staff s USING (staff_id)),
marked AS (
    SELECT *, coalesce(moment - lag(moment) OVER w >= INTERVAL 30 MINUTE, true) AS opens
    FROM placed WINDOW w AS (PARTITION BY customer_id, store_id ORDER BY moment)
), numbered AS (
    SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY customer_id, store_id ORDER BY moment) AS visit FROM marked
)
SELECT customer_id, store_id, min(moment) AS started_at, max(moment) AS ended_at, count(*) FILTER (kind = 'rental') AS rentals,
       count(*) FILTER (kind = 'return') AS returns, count(*) FILTER (kind = 'payment') AS payments,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS paid
FROM numbered GROUP BY customer_id, store_id, visit
