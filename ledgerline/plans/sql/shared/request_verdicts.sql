with objects as (
    select request_id, received_at,
           case when json_valid(body) then case when json_type(body) = 'OBJECT' then body end end as body
    from txn_requests
), texts as (
    select *, body ->> 'account_id' as account_id, body ->> 'amount' as amount_text,
           coalesce(body ->> 'currency', 'USD') as currency,
           body ->> 'transaction_type' as transaction_type, body ->> 'description' as description
    from objects
), typed as (
    select *, case when regexp_full_match(amount_text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
                   then try_cast(amount_text as decimal(10, 2)) end as amount
    from texts
)
select *, make_timestamp(epoch_us(received_at) // 1000000 * 1000000) at time zone 'UTC' as created_at,
       case when body is null then 'malformed'
            when account_id is null then 'missing_account'
            when amount_text is null then 'missing_amount'
            when amount is null then 'bad_amount'
            when coalesce(transaction_type, '') not in ('deposit', 'withdraw', 'transfer') then 'bad_type'
       end as reason
from typed
