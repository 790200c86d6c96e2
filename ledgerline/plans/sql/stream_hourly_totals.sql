select date_trunc('hour', created_at at time zone 'UTC') at time zone 'UTC' as hour_start,
       coalesce(currency, 'USD') as currency, transaction_type,
       count(*) as txn_count, sum(amount)::decimal(20, 2) as total_amount, max(amount) as max_amount
from $published
group by all
