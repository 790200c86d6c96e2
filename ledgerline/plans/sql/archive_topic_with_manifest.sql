with records as (
    select distinct partition_no, record_offset, strlen(record_value) as size_bytes,
           make_timestamp((epoch_us(record_ts) // 30000000 + 1) * 30000000) as flush_time
    from topic_records
    where record_value != ''
), chunked as (
    select *, (row_number() over (partition by partition_no, flush_time order by record_offset) - 1) // 100 as chunk
    from records
)
select partition_no, flush_time at time zone 'UTC' as flush_at, chunk::integer as chunk,
       strftime(flush_time, 'transactions_%Y-%m-%d-%H-%M-%S.json') as file_name,
       count(*) as record_count, min(record_offset) as first_offset, max(record_offset) as last_offset,
       sum(size_bytes)::bigint as payload_bytes
from chunked
group by all
