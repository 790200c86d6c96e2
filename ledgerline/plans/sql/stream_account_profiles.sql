select account_id, coalesce(currency, 'USD') as currency, count(*) as txn_count,
       sum(abs(amount))::decimal(20, 2) as volume, min(created_at) as first_at,
       last(id order by created_at, id) as last_id, max(created_at) as last_at,
       last(transaction_type order by created_at, id) as last_type,
       last(amount order by created_at, id) as last_amount
from $published
group by all
