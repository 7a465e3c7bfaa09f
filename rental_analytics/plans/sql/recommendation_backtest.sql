with current as (
    select * from rental qualify row_number() over (partition by rental_id order by last_update desc) = 1
),
seen as (
    select r.customer_id, r.rental_id, f.film_id
    from current r left join (inventory join film f using (film_id)) using (inventory_id)
    where r.rental_date < timestamp '2006-07-01'
),
watched as (
    select distinct r.customer_id, i.film_id from current r join inventory i using (inventory_id) where r.rental_date < timestamp '2006-07-01'
),
popular as (select film_id, count(*) as n from seen where film_id is not null group by film_id),
affinity as (
    select customer_id, category_id, rank() over (partition by customer_id order by count(*) desc) as place
    from seen left join film_category using (film_id)
    group by customer_id, category_id
),
ranked as (
    select a.customer_id, c.film_id,
           row_number() over (partition by a.customer_id order by p.n // a.place desc, p.n desc, c.film_id, c.category_id) as recommendation
    from affinity a
    join patron using (customer_id)
    join film_category c using (category_id)
    join popular p on p.film_id = c.film_id
    where not exists (select 1 from watched w where w.customer_id = a.customer_id and w.film_id = c.film_id)
    qualify recommendation <= 10
),
later as (
    select distinct r.customer_id, i.film_id from current r join inventory i using (inventory_id) where r.rental_date >= timestamp '2006-07-01'
)
select recommendation, count(*) as recommendations, count(l.film_id) as hits, count(l.film_id) / count(*) as hit_rate
from ranked k left join later l on l.customer_id = k.customer_id and l.film_id = k.film_id
where k.customer_id in (select customer_id from later)
group by recommendation
