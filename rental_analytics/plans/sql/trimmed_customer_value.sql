-- Mean customer value per store and month of 2005 without the top and bottom tenth of customers.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental
    ) WHERE rn = 1
), pay AS (
    SELECT DISTINCT * FROM payment
), value AS (
    SELECT a.city AS store, strftime(r.rental_date, '%Y-%m') AS yearmonth, p.customer_id,
           sum(p.amount) AS total_value
    FROM pay p
    JOIN cur r ON p.rental_id = r.rental_id
    LEFT JOIN patron c ON p.customer_id = c.customer_id
    LEFT JOIN store s ON c.store_id = s.store_id
    LEFT JOIN address a ON s.address_id = a.address_id
    WHERE r.rental_date >= TIMESTAMP '2005-01-01 00:00:00' AND r.rental_date < TIMESTAMP '2006-01-01 00:00:00'
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, percent_rank() OVER (PARTITION BY store, yearmonth ORDER BY total_value DESC NULLS FIRST) AS pr
    FROM value
)
SELECT store, yearmonth, CAST(sum(total_value) AS DOUBLE) / count(total_value) AS avg_customer_value
FROM ranked WHERE pr > 0.1 AND pr < 0.9
GROUP BY 1, 2
HAVING count(total_value) > 0
ORDER BY store NULLS LAST, yearmonth
