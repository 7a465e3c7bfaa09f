select p.staff_id, p.payment_date::date as day, any_value(s.store_id) as store_id,
       count(*) as payments, coalesce(sum(p.amount), 0)::decimal(18,2) as takings
from (select distinct on (payment_id) * from payment) p left join staff s using (staff_id)
group by p.staff_id, p.payment_date::date
