-- Lower-cased words of title then description with their positions, numbered across both.
WITH words AS (
    SELECT film_id, unnest(regexp_extract_all(concat_ws(' ', title, description), '[\pL\p{Nd}]+')) AS word,
           generate_subscripts(regexp_extract_all(concat_ws(' ', title, description), '[\pL\p{Nd}]+'), 1) AS position
    FROM film
)
SELECT film_id, lower(word) AS token, list_sort(list(CAST(position AS INTEGER))) AS positions FROM words GROUP BY 1, 2
