select id, partition_no, record_offset, record_ts, account_id, amount,
       record_ts + interval 24 hour as expires_at,
       expires_at >= timestamptz '2025-04-01 00:00:00+00' as recoverable
from $topic_messages
where reason is null and id not in (select id from $archive_messages)
qualify row_number() over (partition by id order by record_ts desc, partition_no desc, record_offset desc) = 1
