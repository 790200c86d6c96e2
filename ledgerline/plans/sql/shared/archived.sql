select *, cast(created_at at time zone 'UTC' as date) as dt, count(*) over (partition by id) as copies
from $archive_messages
qualify row_number() over (partition by id order by written_at, object_key, line_no) = 1
