-- Payments once per payment_id that pass every rule of the payment table.
SELECT DISTINCT p.* FROM payment p
WHERE p.amount IS NOT NULL
  AND p.rental_id IN (SELECT rental_id FROM rental)
  AND p.customer_id IN (SELECT customer_id FROM patron)
  AND p.staff_id IN (SELECT staff_id FROM staff)
