select partition_no, lag(record_offset) over log + 1 as first_missing, record_offset - 1 as last_missing,
       record_offset - first_missing as missing_count,
       lag(record_ts) over log as ts_before, record_ts as ts_after
from (select distinct partition_no, record_offset, record_ts from topic_records)
window log as (partition by partition_no order by record_offset)
qualify missing_count > 0
