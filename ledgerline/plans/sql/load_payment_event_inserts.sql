with admitted as (
    select * from payment_event_inserts
    where insert_no not in (select insert_no from $event_violations)
    qualify id is null
         or row_number() over (partition by id order by insert_no) = 1 and id not in (select id from payment_events)
)
select *, null::bigint as insert_no from payment_events
union all
select coalesce(id, (select coalesce(max(id), 0) from (select id from payment_events union all select id from admitted))
                    + row_number() over (partition by id is null order by insert_no)),
       type[:255], team_1[:255], team_2[:255], event_date[:255], score[:50], state, insert_no
from admitted
