-- Customers with more than 3 payments and more than 10.00 paid in March 2006.
WITH pay AS (SELECT DISTINCT * FROM payment), q AS (
    SELECT customer_id FROM pay
    WHERE CAST(payment_date AS DATE) BETWEEN DATE '2006-03-01' AND DATE '2006-03-31'
    GROUP BY 1 HAVING count(*) > 3 AND sum(amount) > 10.00
)
SELECT * FROM patron WHERE customer_id IN (SELECT customer_id FROM q)
