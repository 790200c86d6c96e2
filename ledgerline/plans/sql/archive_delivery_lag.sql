with lags as (
    select dt, (floor(epoch(written_at)) - epoch(created_at))::bigint as waited,
           cast(written_at at time zone 'UTC' as date) > dt as next_day
    from $archived
), ranked as (
    select *, 100 * count(*) over (partition by dt order by waited) // count(*) over (partition by dt) as covered
    from lags
)
select dt, count(*) as txn_count,
       min(waited) filter (covered >= 50) as p50_seconds,
       min(waited) filter (covered >= 95) as p95_seconds,
       min(waited) filter (covered >= 99) as p99_seconds,
       max(waited) as max_seconds, count(*) filter (next_day) as next_day_count
from ranked
group by dt
