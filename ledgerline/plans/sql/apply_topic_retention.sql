with young as (
    select distinct partition_no, record_offset, record_ts, coalesce(strlen(record_value), 0) as size_bytes
    from topic_records
    where record_ts >= timestamptz '2025-03-31 00:00:00+00'
), summed as (
    select *, sum(size_bytes) over (partition by partition_no order by record_offset desc)::bigint as retained_bytes
    from young
)
select * from (select unnest([268435456, 1000])::bigint as max_bytes, * from summed)
where retained_bytes <= max_bytes
