-- Customer directory.
SELECT c.customer_id AS id, c.first_name || ' ' || c.last_name AS name, a.address, a.postal_code AS "zip code",
       a.phone, a.city, a.country, CASE WHEN c.activebool THEN 'active' ELSE '' END AS notes, c.store_id AS sid
FROM patron c JOIN address a ON c.address_id = a.address_id
