select *, cast(created_at at time zone 'UTC' as date) as dt
from $topic_messages
where reason is null
qualify row_number() over (partition by id order by record_ts, partition_no, record_offset) = 1
