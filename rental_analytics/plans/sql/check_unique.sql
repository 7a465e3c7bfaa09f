-- Key values held by more than one stored row, per primary key and unique index.
SELECT 'actor' AS table_name, 'actor_id' AS key_columns, CAST(actor_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM actor WHERE actor_id IS NOT NULL GROUP BY actor_id HAVING count(*) > 1
UNION ALL
SELECT 'category' AS table_name, 'category_id' AS key_columns, CAST(category_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM category WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1
UNION ALL
SELECT 'film' AS table_name, 'film_id' AS key_columns, CAST(film_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM film WHERE film_id IS NOT NULL GROUP BY film_id HAVING count(*) > 1
UNION ALL
SELECT 'film_actor' AS table_name, 'actor_id,film_id' AS key_columns, CAST(actor_id AS VARCHAR) || '|' || CAST(film_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM film_actor WHERE actor_id IS NOT NULL AND film_id IS NOT NULL GROUP BY actor_id, film_id HAVING count(*) > 1
UNION ALL
SELECT 'film_category' AS table_name, 'film_id,category_id' AS key_columns, CAST(film_id AS VARCHAR) || '|' || CAST(category_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM film_category WHERE film_id IS NOT NULL AND category_id IS NOT NULL GROUP BY film_id, category_id HAVING count(*) > 1
UNION ALL
SELECT 'address' AS table_name, 'address_id' AS key_columns, CAST(address_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM address WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(*) > 1
UNION ALL
SELECT 'store' AS table_name, 'store_id' AS key_columns, CAST(store_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM store WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1
UNION ALL
SELECT 'store' AS table_name, 'manager_staff_id' AS key_columns, CAST(manager_staff_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM store WHERE manager_staff_id IS NOT NULL GROUP BY manager_staff_id HAVING count(*) > 1
UNION ALL
SELECT 'staff' AS table_name, 'staff_id' AS key_columns, CAST(staff_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM staff WHERE staff_id IS NOT NULL GROUP BY staff_id HAVING count(*) > 1
UNION ALL
SELECT 'patron' AS table_name, 'customer_id' AS key_columns, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM patron WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'inventory' AS table_name, 'inventory_id' AS key_columns, CAST(inventory_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM inventory WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING count(*) > 1
UNION ALL
SELECT 'rental' AS table_name, 'rental_id' AS key_columns, CAST(rental_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM rental WHERE rental_id IS NOT NULL GROUP BY rental_id HAVING count(*) > 1
UNION ALL
SELECT 'rental' AS table_name, 'rental_date,inventory_id,customer_id' AS key_columns, CAST(rental_date AS VARCHAR) || '|' || CAST(inventory_id AS VARCHAR) || '|' || CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM rental WHERE rental_date IS NOT NULL AND inventory_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY rental_date, inventory_id, customer_id HAVING count(*) > 1
UNION ALL
SELECT 'payment' AS table_name, 'payment_id' AS key_columns, CAST(payment_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM payment WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
