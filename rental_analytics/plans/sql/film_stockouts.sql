-- Between two neighbouring moments of a film in a store nothing changes, so
-- each such piece is out of stock if every copy has a loan that covers it.
with loans as (
    select i.film_id, i.store_id, i.inventory_id, r.rental_date as since,
           least(coalesce(r.return_date, timestamp '2007-01-01'), timestamp '2007-01-01') as upto
    from (select * from rental qualify row_number() over (partition by rental_id order by last_update desc) = 1) r
    join inventory i using (inventory_id)
),
valid as (select * from loans where since < upto),
moments as (
    select film_id, store_id, since as moment from valid
    union
    select film_id, store_id, upto from valid
),
pieces as (
    select *, lead(moment) over (partition by film_id, store_id order by moment) as following from moments
),
copies as (select film_id, store_id, count(*) as copies from inventory group by all),
covered as (
    select p.film_id, p.store_id, p.moment, p.following, count(distinct v.inventory_id) as away
    from pieces p join valid v on v.film_id = p.film_id and v.store_id = p.store_id and v.since <= p.moment and v.upto > p.moment
    group by all
),
gone as (
    select c.*, lag(c.following) over (partition by c.film_id, c.store_id order by c.moment) as before
    from covered c join copies n on n.film_id = c.film_id and n.store_id = c.store_id and n.copies = c.away
)
select n.film_id, n.store_id, n.copies,
       count(g.moment) filter (where g.before is distinct from g.moment) as stockouts,
       coalesce(sum(epoch_us(g.following) - epoch_us(g.moment)), 0)::double / 3.6e9 as hours_out
from copies n left join gone g on g.film_id = n.film_id and g.store_id = n.store_id
group by all
