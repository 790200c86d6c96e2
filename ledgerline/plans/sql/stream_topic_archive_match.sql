select id, record_ts as published_at, written_at as archived_at,
       case when record_ts is null then 'unpublished'
            when written_at is null then 'unarchived'
            when written_at > record_ts + interval 60 second then 'delayed'
            else 'on_time'
       end as outcome
from $published p
full join $archived a using (id)
