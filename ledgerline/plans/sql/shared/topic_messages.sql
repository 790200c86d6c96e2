with carriers as (
    select distinct partition_no, record_offset, record_ts, record_value as message from topic_records
)
select * from $decoded
