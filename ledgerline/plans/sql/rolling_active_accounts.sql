with visits as (
    select distinct account_id, dt, min(dt) over (partition by account_id) as first_day from $transactions
), calendar as (
    select unnest(generate_series(min(dt), max(dt), interval 1 day))::date as dt from visits
)
select c.dt,
       count(distinct account_id) filter (first_day = c.dt) as new_accounts,
       count(distinct account_id) filter (v.dt = c.dt) as active_1d,
       count(distinct account_id) filter (v.dt > c.dt - 7) as active_7d,
       count(distinct account_id) as active_30d
from calendar c
left join visits v on v.dt between c.dt - 29 and c.dt
group by c.dt
