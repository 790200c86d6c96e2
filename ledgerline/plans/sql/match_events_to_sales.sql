select s.id as sale_id, e.id as event_id, order_status_name, merchant_id, state
from sale s
left join $typed_events e on e.user_id = s.customer_id and e.event_date = s.order_date and e.amount = s.amount
