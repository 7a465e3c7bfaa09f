with cur as (
    select * from rental qualify row_number() over (partition by rental_id order by last_update desc) = 1
),
judged as (
    select p.*,
           create_date < date '2005-01-01'
           and not exists (from cur r where r.customer_id = p.customer_id
                           and (return_date is null or greatest(rental_date, return_date) >= timestamp '2005-01-01'))
           and not exists (from payment y where y.customer_id = p.customer_id and payment_date >= timestamp '2005-01-01') as gone
    from patron p
)
select customer_id, store_id,
       if(gone, '', first_name) as first_name, if(gone, '', last_name) as last_name, if(gone, null, email) as email,
       address_id, if(gone, false, activebool) as activebool, create_date,
       if(gone, timestamp '2007-01-01', last_update) as last_update, if(gone, 0, active) as active
from judged
