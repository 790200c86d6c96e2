select v.insert_no, v.reason, a.order_date, a.order_status_name, a.amount, a.customer_id
from $sale_verdicts v
left join $sale_verdicts a on a.insert_no = v.insert_no and a.reason is null
