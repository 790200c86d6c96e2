select id, type,
       case when regexp_full_match(team_1, 'user_\d{1,18}') then team_1[6:]::bigint end as user_id,
       case when regexp_full_match(team_2, 'merchant_\d{1,18}') then team_2[10:]::bigint end as merchant_id,
       case when regexp_full_match(event_date, '\d{4}-\d\d-\d\d') then try_cast(event_date as date) end as event_date,
       case when regexp_full_match(score, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
            then try_cast(score as decimal(10, 2)) end as amount,
       state
from payment_events
