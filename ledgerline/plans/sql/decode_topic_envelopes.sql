select m.partition_no, m.record_offset, m.reason,
       v.id, v.account_id, v.amount, v.currency, v.transaction_type, v.description, v.created_at, v.status
from $topic_messages m
left join (select * from $topic_messages where reason is null) v using (partition_no, record_offset)
