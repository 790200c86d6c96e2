with stays as (
    select epoch_us(record_ts) // 3600000000 as entered,
           if(written_at is null, null, epoch_us(greatest(record_ts, written_at)) // 3600000000) as gone,
           count(*) as transactions
    from $published p
    left join $archived a using (id)
    group by entered, gone
), busy_hours as (
    select entered as hour_no from stays union select gone from stays where gone is not null
)
select to_timestamp(hour_no * 3600) as hour_start,
       sum(if(entered = hour_no, transactions, 0))::bigint as published_count,
       sum(if(gone = hour_no, transactions, 0))::bigint as archived_count,
       sum(if(gone is null or gone > hour_no, transactions, 0))::bigint as backlog
from busy_hours
join stays on entered <= hour_no
group by hour_no
