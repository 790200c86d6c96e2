select cast(created_at at time zone 'UTC' as date) as dt, currency, transaction_type, count(*) as txn_count,
       sum(amount)::decimal(20, 2) as total_amount, count(distinct account_id) as account_count
from $request_verdicts
where reason is null
group by all
