with current as (
    select *, date_trunc('month', rental_date)::date as month, date_trunc('month', min(rental_date) over (partition by customer_id))::date as cohort
    from (select * from rental qualify row_number() over (partition by rental_id order by last_update desc) = 1)
),
sizes as (select cohort, count(distinct customer_id) as customers from current group by cohort),
months as (
    select cohort, customers, unnest(generate_series(cohort, (select max(month) from current), interval 1 month))::date as month
    from sizes
),
paid as (select rental_id, sum(amount) as amount from (select distinct on (payment_id) * from payment) group by rental_id),
activity as (
    select cohort, month, count(distinct customer_id) as active, sum(amount) as revenue
    from current left join paid using (rental_id)
    group by all
)
select strftime(cohort, '%Y-%m') as cohort, datediff('month', cohort, month)::int as month_number, customers,
       coalesce(active, 0) as active, coalesce(active, 0) / customers as retention, coalesce(revenue, 0)::decimal(18,2) as revenue
from months left join activity using (cohort, month)
