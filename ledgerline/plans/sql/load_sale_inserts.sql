select *, null::bigint as insert_no from sale
union all
select coalesce(id, (select coalesce(max(id), 0) from (select id from sale union all select id from $new_orders))
                    + row_number() over (partition by id is null order by insert_no)),
       order_date, order_status_name, amount, customer_id, insert_no
from $new_orders
