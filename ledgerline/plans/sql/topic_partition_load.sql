with records as (
    select cast(record_ts at time zone 'UTC' as date) as dt, partition_no, record_offset,
           coalesce(max(strlen(record_value)), 0) as size_bytes, count(*) as deliveries
    from topic_records
    group by all
)
select dt, partition_no, count(*) as record_count, (sum(deliveries) - count(*))::bigint as redelivered_count,
       sum(size_bytes)::bigint as payload_bytes,
       sum(size_bytes) / nullif(sum(sum(size_bytes)) over (partition by dt), 0) as day_share,
       sum(size_bytes) / 268435456 as limit_used
from records
group by dt, partition_no
