with sales as (
    select id as sale_id, customer_id, order_date as dt, amount,
           row_number() over (partition by customer_id, order_date, amount order by id) as turn
    from sale
), payments as (
    select id as event_id, user_id as customer_id, event_date as dt, amount,
           row_number() over (partition by user_id, event_date, amount order by id) as turn
    from $typed_events
    where type = 'transaction'
)
select sale_id, event_id,
       case when sale_id is null then 'surplus' when event_id is null then 'unpaid' else 'settled' end as outcome,
       customer_id, dt, amount
from sales
full join payments using (customer_id, dt, amount, turn)
