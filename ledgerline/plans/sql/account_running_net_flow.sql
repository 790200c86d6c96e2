with entries as (
    select id, account_id, currency, row_number() over history as entry_no,
           sum(case transaction_type when 'deposit' then amount when 'withdraw' then -amount else 0 end)
               over history::decimal(20, 2) as running_net
    from $transactions
    window history as (partition by account_id, currency order by created_at, id)
)
select *, min(running_net) over (partition by account_id, currency order by entry_no) as lowest_net
from entries
