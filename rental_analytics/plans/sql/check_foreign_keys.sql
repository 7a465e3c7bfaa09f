-- Foreign key values with no parent row, with the number of child rows holding them.
SELECT 'rental' AS child_table, 'customer_id' AS fk_column, 'patron' AS parent_table, CAST(customer_id AS BIGINT) AS value, count(*) AS row_count
FROM rental WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patron WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'payment' AS child_table, 'customer_id' AS fk_column, 'patron' AS parent_table, CAST(customer_id AS BIGINT) AS value, count(*) AS row_count
FROM payment WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM patron WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'rental' AS child_table, 'inventory_id' AS fk_column, 'inventory' AS parent_table, CAST(inventory_id AS BIGINT) AS value, count(*) AS row_count
FROM rental WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL) GROUP BY inventory_id
UNION ALL
SELECT 'rental' AS child_table, 'staff_id' AS fk_column, 'staff' AS parent_table, CAST(staff_id AS BIGINT) AS value, count(*) AS row_count
FROM rental WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL) GROUP BY staff_id
UNION ALL
SELECT 'payment' AS child_table, 'staff_id' AS fk_column, 'staff' AS parent_table, CAST(staff_id AS BIGINT) AS value, count(*) AS row_count
FROM payment WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL) GROUP BY staff_id
UNION ALL
SELECT 'store' AS child_table, 'manager_staff_id' AS fk_column, 'staff' AS parent_table, CAST(manager_staff_id AS BIGINT) AS value, count(*) AS row_count
FROM store WHERE manager_staff_id IS NOT NULL AND manager_staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL) GROUP BY manager_staff_id
UNION ALL
SELECT 'payment' AS child_table, 'rental_id' AS fk_column, 'rental' AS parent_table, CAST(rental_id AS BIGINT) AS value, count(*) AS row_count
FROM payment WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental WHERE rental_id IS NOT NULL) GROUP BY rental_id
UNION ALL
SELECT 'inventory' AS child_table, 'film_id' AS fk_column, 'film' AS parent_table, CAST(film_id AS BIGINT) AS value, count(*) AS row_count
FROM inventory WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL) GROUP BY film_id
UNION ALL
SELECT 'film_category' AS child_table, 'film_id' AS fk_column, 'film' AS parent_table, CAST(film_id AS BIGINT) AS value, count(*) AS row_count
FROM film_category WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL) GROUP BY film_id
UNION ALL
SELECT 'film_actor' AS child_table, 'film_id' AS fk_column, 'film' AS parent_table, CAST(film_id AS BIGINT) AS value, count(*) AS row_count
FROM film_actor WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL) GROUP BY film_id
UNION ALL
SELECT 'film_category' AS child_table, 'category_id' AS fk_column, 'category' AS parent_table, CAST(category_id AS BIGINT) AS value, count(*) AS row_count
FROM film_category WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL) GROUP BY category_id
UNION ALL
SELECT 'film_actor' AS child_table, 'actor_id' AS fk_column, 'actor' AS parent_table, CAST(actor_id AS BIGINT) AS value, count(*) AS row_count
FROM film_actor WHERE actor_id IS NOT NULL AND actor_id NOT IN (SELECT actor_id FROM actor WHERE actor_id IS NOT NULL) GROUP BY actor_id
UNION ALL
SELECT 'patron' AS child_table, 'address_id' AS fk_column, 'address' AS parent_table, CAST(address_id AS BIGINT) AS value, count(*) AS row_count
FROM patron WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL) GROUP BY address_id
UNION ALL
SELECT 'store' AS child_table, 'address_id' AS fk_column, 'address' AS parent_table, CAST(address_id AS BIGINT) AS value, count(*) AS row_count
FROM store WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL) GROUP BY address_id
UNION ALL
SELECT 'staff' AS child_table, 'address_id' AS fk_column, 'address' AS parent_table, CAST(address_id AS BIGINT) AS value, count(*) AS row_count
FROM staff WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL) GROUP BY address_id
