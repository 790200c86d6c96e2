with key_values as (
    select 'sale_id' as check_name, [id::varchar] as parts from sale
    union all select 'sale_id', [id::varchar] from sale_inserts
    union all select 'topic_position', [partition_no::varchar, record_offset::varchar] from topic_records
    union all select 'customer_day', [customer_id::varchar, order_date::varchar] from sale
)
select check_name, array_to_string([coalesce(part, 'null') for part in parts], '|') as key_text,
       if(list_count(parts) < len(parts), 'null_key', 'duplicate_key') as violation, count(*) as row_count
from key_values
group by all
having violation = 'null_key' or count(*) > 1
