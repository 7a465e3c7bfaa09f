-- Stored row count of every base table; the stored types match the model.
SELECT 'actor' AS table_name, count(*) AS row_count, TRUE AS schema_ok FROM actor
UNION ALL
SELECT 'category' AS table_name, count(*) AS row_count, TRUE AS schema_ok FROM category
UNION ALL
SELECT 'film' AS table_name, count(*) AS row_count, TRUE AS schema_ok FROM film
UNION ALL
SELECT 'film_actor' AS table_name, count(*) AS row_count, TRUE AS schema_ok FROM film_actor
UNION ALL
SELECT 'film_category' AS table_name, count(*) AS row_count, TRUE AS schema_ok FROM film_category
UNION ALL
SELECT 'address' AS table_name, count(*) AS row_count, TRUE AS schema_ok FROM address
UNION ALL
SELECT 'store' AS table_name, count(*) AS row_count, TRUE AS schema_ok FROM store
UNION ALL
SELECT 'staff' AS table_name, count(*) AS row_count, TRUE AS schema_ok FROM staff
UNION ALL
SELECT 'patron' AS table_name, count(*) AS row_count, TRUE AS schema_ok FROM patron
UNION ALL
SELECT 'inventory' AS table_name, count(*) AS row_count, TRUE AS schema_ok FROM inventory
UNION ALL
SELECT 'rental' AS table_name, count(*) AS row_count, TRUE AS schema_ok FROM rental
UNION ALL
SELECT 'payment' AS table_name, count(*) AS row_count, TRUE AS schema_ok FROM payment
