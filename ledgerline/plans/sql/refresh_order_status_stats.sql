with all_orders as (
    select order_date, order_status_name, true as was_stored from sale
    union all
    select order_date, order_status_name, false from $new_orders
)
select order_date as dt, order_status_name, count(*)::integer as orders_count,
       count(*) filter (was_stored)::integer as previous_count
from all_orders
where order_date is not null and order_status_name is not null
group by all
