with additions as (
    select dt, coalesce(currency, 'USD') as currency, cast(written_at at time zone 'UTC' as date) as known_on,
           count(*) as added_count, sum(amount)::decimal(20, 2) as added_amount
    from $archived
    group by all
)
select *, sum(added_count) over so_far::bigint as txn_count,
       sum(added_amount) over so_far::decimal(20, 2) as total_amount
from additions
window so_far as (partition by dt, currency order by known_on)
