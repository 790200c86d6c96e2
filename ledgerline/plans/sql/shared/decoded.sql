-- Decodes the column `message` of an enclosing query's `carriers`.
with objects as (
    select * replace (
        case when json_valid(message) then case when json_type(message) = 'OBJECT' then message end end
        as message)
    from carriers
), payloads as (
    select *, case when json_type(message -> 'data') = 'OBJECT' then message -> 'data' end as payload
    from objects
), typed as (
    select *,
           case when regexp_full_match(payload ->> 'id', '[+-]?\d+')
                then try_cast(payload ->> 'id' as bigint) end as id,
           payload ->> 'account_id' as account_id,
           case when regexp_full_match(payload ->> 'amount', '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                then try_cast(payload ->> 'amount' as decimal(10, 2)) end as amount,
           payload ->> 'currency' as currency,
           payload ->> 'transaction_type' as transaction_type,
           payload ->> 'description' as description,
           case when regexp_full_match(payload ->> 'created_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                then try_strptime(payload ->> 'created_at', '%Y-%m-%dT%H:%M:%SZ') at time zone 'UTC'
           end as created_at,
           payload ->> 'status' as status
    from payloads
)
select * exclude (message, payload),
       case when message is null then 'malformed'
            when (message ->> 'action') is distinct from 'create' then 'unknown_action'
            when id is null or account_id is null or amount is null
                 or transaction_type is null or created_at is null then 'bad_data'
       end as reason
from typed
