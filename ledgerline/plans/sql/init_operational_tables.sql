select 'sale' as table_name,
       unnest(['id', 'order_date', 'order_status_name', 'amount', 'customer_id']) as column_name,
       unnest([1, 2, 3, 4, 5]) as column_no,
       unnest(['bigint', 'date', 'string', 'decimal(10,2)', 'bigint']) as data_type,
       count(*) as row_count,
       unnest([count(id), count(order_date), count(order_status_name), count(amount), count(customer_id)])
           as filled_count
from sale
union all
select 'payment_events',
       unnest(['id', 'type', 'team_1', 'team_2', 'event_date', 'score', 'state']),
       unnest([1, 2, 3, 4, 5, 6, 7]),
       unnest(['bigint', 'string', 'string', 'string', 'string', 'string', 'string']),
       count(*),
       unnest([count(id), count(type), count(team_1), count(team_2), count(event_date), count(score), count(state)])
from payment_events
union all
select 'order_status_stats', unnest(['dt', 'order_status_name', 'orders_count']), unnest([1, 2, 3]),
       unnest(['date', 'string', 'int']), 0, 0
