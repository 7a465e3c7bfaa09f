-- Non-NULL emails of each address's customers in byte order, joined by comma and space.
SELECT address_id, string_agg(email, ', ' ORDER BY email) AS emails FROM patron GROUP BY 1
