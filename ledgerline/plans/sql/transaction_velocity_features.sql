select id,
       count(*) over (account range between 3600000000 preceding and 1 preceding) as count_1h,
       count(*) over (account range between 86400000000 preceding and 1 preceding) as count_24h,
       coalesce(sum(abs(amount)) over (wallet range between 86400000000 preceding and 1 preceding), 0)
           ::decimal(20, 2) as amount_24h,
       max(created_at) over (account range between unbounded preceding and 1 preceding) as previous_at,
       micros = min(micros) over wallet as new_currency
from $transactions
window account as (partition by account_id order by micros),
       wallet as (partition by account_id, currency order by micros)
