select customer_id, count(*) as order_count,
       count(*) filter (order_status_name = 'completed') as completed_count,
       count(*) filter (order_status_name = 'cancelled') as cancelled_count,
       coalesce(sum(amount) filter (order_status_name = 'completed'), 0)::decimal(20, 2) as completed_amount,
       min(order_date) as first_order, max(order_date) as last_order,
       rank() over (order by completed_amount desc) as spend_rank
from sale
where customer_id is not null
group by customer_id
