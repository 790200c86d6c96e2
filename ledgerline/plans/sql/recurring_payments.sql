with gaps as (
    select *, dt - lag(dt) over (partition by account_id, currency, transaction_type, amount order by dt) as gap
    from (select distinct account_id, currency, transaction_type, amount, dt from $transactions where amount > 0)
)
select account_id, currency, transaction_type, amount, count(*) as day_count,
       min(dt) as first_day, max(dt) as last_day,
       min(gap)::integer as min_gap_days, max(gap)::integer as max_gap_days
from gaps
group by all
having count(*) >= 3 and min(gap) >= 6 and max(gap) - min(gap) <= 3
