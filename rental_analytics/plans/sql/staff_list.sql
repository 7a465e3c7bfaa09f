-- Staff directory.
SELECT s.staff_id AS id, s.first_name || ' ' || s.last_name AS name, a.address, a.postal_code AS "zip code",
       a.phone, a.city, a.country, s.store_id AS sid
FROM staff s JOIN address a ON s.address_id = a.address_id
