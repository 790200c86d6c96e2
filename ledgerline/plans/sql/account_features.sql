select account_id, currency, count(*) as txn_count,
       count(*) filter (transaction_type = 'deposit') as deposit_count,
       count(*) filter (transaction_type = 'withdraw') as withdraw_count,
       count(*) filter (transaction_type = 'transfer') as transfer_count,
       sum(if(transaction_type = 'deposit', amount, 0))::decimal(20, 2) as deposit_amount,
       sum(if(transaction_type = 'withdraw', amount, 0))::decimal(20, 2) as withdraw_amount,
       sum(if(transaction_type = 'transfer', amount, 0))::decimal(20, 2) as transfer_amount,
       max(amount) as max_amount, count(distinct dt) as active_days, max(created_at) as last_activity
from $transactions
where created_at <= timestamptz '2025-03-31 00:00:00+00'
group by all
