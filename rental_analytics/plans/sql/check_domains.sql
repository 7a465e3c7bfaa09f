-- Rows breaking NOT NULL, rating, release year and length rules, with the broken rule names.
SELECT 'film' AS table_name, CAST(film_id AS BIGINT) AS id, failed FROM (
    SELECT film_id, list_filter([CASE WHEN rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17') THEN 'rating:enum' END, CASE WHEN release_year IS NOT NULL AND release_year NOT BETWEEN 1901 AND 2155 THEN 'release_year:range' END, CASE WHEN length(title) > 255 THEN 'title:length' END], lambda x: x IS NOT NULL) AS failed FROM film
) WHERE len(failed) > 0
UNION ALL
SELECT 'patron' AS table_name, CAST(customer_id AS BIGINT) AS id, failed FROM (
    SELECT customer_id, list_filter([CASE WHEN length(email) > 50 THEN 'email:length' END, CASE WHEN length(first_name) > 45 THEN 'first_name:length' END, CASE WHEN length(last_name) > 45 THEN 'last_name:length' END], lambda x: x IS NOT NULL) AS failed FROM patron
) WHERE len(failed) > 0
UNION ALL
SELECT 'address' AS table_name, CAST(address_id AS BIGINT) AS id, failed FROM (
    SELECT address_id, list_filter([CASE WHEN length(address2) > 50 THEN 'address2:length' END, CASE WHEN length(address) > 50 THEN 'address:length' END, CASE WHEN length(city) > 50 THEN 'city:length' END, CASE WHEN length(country) > 50 THEN 'country:length' END, CASE WHEN length(district) > 20 THEN 'district:length' END, CASE WHEN length(phone) > 20 THEN 'phone:length' END, CASE WHEN length(postal_code) > 10 THEN 'postal_code:length' END], lambda x: x IS NOT NULL) AS failed FROM address
) WHERE len(failed) > 0
UNION ALL
SELECT 'staff' AS table_name, CAST(staff_id AS BIGINT) AS id, failed FROM (
    SELECT staff_id, list_filter([CASE WHEN length(email) > 50 THEN 'email:length' END, CASE WHEN length(first_name) > 45 THEN 'first_name:length' END, CASE WHEN length(last_name) > 45 THEN 'last_name:length' END, CASE WHEN length(password) > 40 THEN 'password:length' END, CASE WHEN length(username) > 16 THEN 'username:length' END], lambda x: x IS NOT NULL) AS failed FROM staff
) WHERE len(failed) > 0
UNION ALL
SELECT 'actor' AS table_name, CAST(actor_id AS BIGINT) AS id, failed FROM (
    SELECT actor_id, list_filter([CASE WHEN length(first_name) > 45 THEN 'first_name:length' END, CASE WHEN length(last_name) > 45 THEN 'last_name:length' END], lambda x: x IS NOT NULL) AS failed FROM actor
) WHERE len(failed) > 0
UNION ALL
SELECT 'category' AS table_name, CAST(category_id AS BIGINT) AS id, failed FROM (
    SELECT category_id, list_filter([CASE WHEN length(name) > 25 THEN 'name:length' END], lambda x: x IS NOT NULL) AS failed FROM category
) WHERE len(failed) > 0
UNION ALL
SELECT 'payment' AS table_name, CAST(payment_id AS BIGINT) AS id, failed FROM (
    SELECT payment_id, list_filter([CASE WHEN amount IS NULL THEN 'amount:not_null' END], lambda x: x IS NOT NULL) AS failed FROM (SELECT DISTINCT * FROM payment)
) WHERE len(failed) > 0
