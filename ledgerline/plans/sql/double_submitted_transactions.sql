with steps as (
    select *, lag(id) over alike as previous_id,
           coalesce(micros - lag(micros) over alike <= 60000000, false) as repeats
    from $transactions
    window alike as (partition by account_id, currency, transaction_type, amount, description order by created_at, id)
)
select id, previous_id, last_value(if(repeats, null, id) ignore nulls) over alike as original_id, account_id, amount
from steps
window alike as (partition by account_id, currency, transaction_type, amount, description order by created_at, id)
qualify repeats
