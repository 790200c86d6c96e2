select dt, coalesce(currency, 'USD') as currency, transaction_type, count(*) as txn_count,
       sum(amount)::decimal(20, 2) as total_amount, count(distinct account_id) as account_count,
       count(*) filter (written_at >= timestamptz '2025-03-29 00:00:00+00') as new_count
from $archived
group by all
