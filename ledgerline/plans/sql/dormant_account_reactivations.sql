select id, account_id, created_at, lag(created_at) over history as previous_at,
       ((micros - lag(micros) over history) // 86400000000)::integer as silent_days,
       count(*) over (partition by account_id order by micros range between current row and 86400000000 following)
           as count_next_24h
from $transactions
window history as (partition by account_id order by created_at, id)
qualify silent_days >= 30
