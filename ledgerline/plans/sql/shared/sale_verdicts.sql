with typed as (
    select *,
           case when regexp_full_match(order_date, ' *\d{4}-\d\d-\d\d *')
                then try_cast(trim(order_date) as date) end as typed_date,
           case when regexp_full_match(amount, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
                then try_cast(try_cast(trim(amount) as decimal(18, 2)) as decimal(10, 2)) end as typed_amount,
           case when regexp_full_match(customer_id, ' *[+-]?\d+ *')
                then try_cast(trim(customer_id) as integer) end as typed_customer
    from sale_inserts
)
select insert_no, id,
       case when order_date is not null and typed_date is null then 'bad_date'
            when replace(order_status_name[101:], ' ', '') != '' then 'status_too_long'
            when amount is not null and typed_amount is null then 'bad_amount'
            when customer_id is not null and typed_customer is null then 'bad_customer'
       end as reason,
       typed_date as order_date, order_status_name[:100] as order_status_name,
       typed_amount as amount, typed_customer::bigint as customer_id
from typed
