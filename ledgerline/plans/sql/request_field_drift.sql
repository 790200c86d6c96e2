with objects as (
    select cast(received_at at time zone 'UTC' as date) as dt, body, count(*) over (partition by dt) as in_day
    from txn_requests
    where case when json_valid(body) then json_type(body) = 'OBJECT' end
), fields as (
    select *, unnest(json_keys(body)) as field_name from objects
)
select dt, field_name,
       case json_type(body, '/' || field_name)
            when 'VARCHAR' then 'string' when 'BOOLEAN' then 'boolean' when 'NULL' then 'null'
            when 'OBJECT' then 'object' when 'ARRAY' then 'array' else 'number'
       end as value_kind,
       count(*) as request_count, count(*) / max(in_day) as day_share
from fields
group by all
