select id,
       concat_ws(',',
           if(count(distinct [account_id]) > 1, 'account_id', null),
           if(count(distinct [amount]) > 1, 'amount', null),
           if(count(distinct [currency]) > 1, 'currency', null),
           if(count(distinct [transaction_type]) > 1, 'transaction_type', null),
           if(count(distinct [description]) > 1, 'description', null),
           if(count(distinct [created_at]) > 1, 'created_at', null),
           if(count(distinct [status]) > 1, 'status', null)) as differing_fields,
       min(record_ts) as first_sent_at, max(record_ts) as last_sent_at,
       max(amount) - min(amount) as amount_spread
from $topic_messages
where reason is null
group by id
having differing_fields != ''
