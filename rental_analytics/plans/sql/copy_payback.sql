with current as (
    select * from rental qualify row_number() over (partition by rental_id order by last_update desc) = 1
),
paid as (
    select r.inventory_id, p.amount, p.payment_date,
           sum(p.amount) over (partition by r.inventory_id order by p.payment_date) as so_far
    from (select distinct on (payment_id) * from payment) p join current r using (rental_id)
    where p.amount is not null
)
select i.inventory_id, i.film_id, i.store_id, f.replacement_cost,
       coalesce(sum(p.amount), 0)::decimal(18,2) as earned,
       min(p.payment_date) filter (where p.so_far >= f.replacement_cost) as paid_back_at
from inventory i left join film f using (film_id) left join paid p using (inventory_id)
group by all
