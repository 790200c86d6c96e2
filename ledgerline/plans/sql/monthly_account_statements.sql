with flows as (
    select *, date_trunc('month', dt)::date as month_start,
           case transaction_type when 'deposit' then amount when 'withdraw' then -amount else 0 end as net
    from $transactions
), calendar as (
    select account_id, currency,
           unnest(generate_series(min(month_start), (select max(month_start) from flows), interval 1 month))::date
               as month_start
    from flows
    group by account_id, currency
), monthly as (
    select account_id, currency, month_start, count(id) as txn_count,
           sum(if(transaction_type = 'deposit', amount, 0))::decimal(20, 2) as deposit_amount,
           sum(if(transaction_type = 'withdraw', amount, 0))::decimal(20, 2) as withdraw_amount,
           sum(if(transaction_type = 'transfer', amount, 0))::decimal(20, 2) as transfer_amount,
           coalesce(sum(net), 0) as net
    from calendar
    left join flows using (account_id, currency, month_start)
    group by all
)
select * exclude (net), (sum(net) over history - net)::decimal(20, 2) as opening_net,
       sum(net) over history::decimal(20, 2) as closing_net
from monthly
window history as (partition by account_id, currency order by month_start)
