select dt, currency, transaction_type, count(*) as txn_count,
       sum(amount)::decimal(20, 2) as total_amount, count(distinct account_id) as account_count
from $transactions
group by all
