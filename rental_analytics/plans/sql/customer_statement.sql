with current as (
    select * from rental qualify row_number() over (partition by rental_id order by last_update desc) = 1
),
charged as (
    select r.*, f.rental_rate, f.rental_duration,
           floor((epoch_us(r.return_date) - epoch_us(r.rental_date) - f.rental_duration * 86400000000) / 86400000000.0) as late_days
    from current r join inventory using (inventory_id) join film f using (film_id)
),
entries as (
    select customer_id, rental_date as moment, 1 as place, 'rental' as kind, rental_id as source_id, rental_rate::decimal(18,2) as amount
    from charged
    union all
    select customer_id, return_date, 2, 'late', rental_id, late_days::decimal(18,2) from charged where late_days >= 1
    union all
    select customer_id, payment_date, 3, 'payment', payment_id, -amount::decimal(18,2)
    from (select distinct on (payment_id) * from payment) where amount is not null
)
select customer_id,
       row_number() over (partition by customer_id order by moment, place, source_id) as entry,
       moment, kind, source_id, amount,
       (sum(amount) over (partition by customer_id order by moment, place, source_id))::decimal(18,2) as balance
from entries
where customer_id in (select customer_id from patron)
