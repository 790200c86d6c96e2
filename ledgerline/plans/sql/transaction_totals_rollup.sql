with periods as (
    select *, unnest(['day', 'month', 'all']) as period_kind,
           unnest([dt, date_trunc('month', dt)::date, null]) as period_start
    from $transactions
), kinds as (
    select * exclude (transaction_type), unnest([transaction_type, null]) as transaction_type from periods
)
select currency, period_kind, period_start, transaction_type, count(*) as txn_count,
       sum(amount)::decimal(20, 2) as total_amount, count(distinct account_id) as account_count
from kinds
group by all
