with recursive numbered as materialized (
    select *, row_number() over (partition by partition_no order by record_offset) as place
    from (select distinct partition_no, record_offset, record_ts from topic_records)
), ahead as (
    select *, list(epoch_us(record_ts)) over batch as times, list(record_offset) over batch as offsets
    from numbered
    window batch as (partition by partition_no order by place rows between current row and 99 following)
), possible as materialized (
    select partition_no, place, record_ts as opened_at, record_offset as first_offset,
           coalesce(list_position([t - times[1] >= 30000000 for t in times], true) - 1, len(times)) as record_count,
           offsets[record_count] as last_offset
    from ahead
), batches as (
    select *, 1::bigint as batch_no from possible where place = 1
    union all
    select p.*, b.batch_no + 1
    from batches b
    join possible p on p.partition_no = b.partition_no and p.place = b.place + b.record_count
)
select partition_no, batch_no, opened_at, first_offset, last_offset, record_count from batches
