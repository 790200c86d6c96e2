select order_date as dt, count(*) as order_count,
       count(*) filter (order_status_name = 'completed') as completed_count,
       count(*) filter (order_status_name = 'pending') as pending_count,
       count(*) filter (order_status_name = 'cancelled') as cancelled_count,
       order_count - completed_count - pending_count - cancelled_count as other_count,
       coalesce(sum(amount) filter (order_status_name = 'completed'), 0)::decimal(20, 2) as completed_amount,
       coalesce(sum(amount) filter (order_status_name = 'pending'), 0)::decimal(20, 2) as pending_amount,
       cancelled_count / order_count as cancel_rate
from sale
where order_date is not null
group by order_date
