with busy as (
    select dt, currency, transaction_type, count(*) as txn_count, sum(amount) as total_amount
    from $transactions
    group by all
), calendar as (
    select *, unnest((select generate_series(min(dt), max(dt), interval 1 day) from busy))::date as dt
    from (select distinct currency, transaction_type from busy)
), filled as (
    select dt, currency, transaction_type, coalesce(txn_count, 0) as txn_count,
           coalesce(total_amount, 0)::decimal(20, 2) as total_amount
    from calendar
    left join busy using (dt, currency, transaction_type)
)
select *, sum(txn_count) over last_week::bigint as count_7d,
       sum(total_amount) over last_week::decimal(20, 2) as amount_7d,
       (total_amount - lag(total_amount, 7) over series)::decimal(20, 2) as week_change
from filled
window series as (partition by currency, transaction_type order by dt),
       last_week as (partition by currency, transaction_type order by dt rows 6 preceding)
