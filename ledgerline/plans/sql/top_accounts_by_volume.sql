with volumes as (
    select date_trunc('month', dt)::date as month_start, currency, account_id,
           count(*) as txn_count, sum(abs(amount))::decimal(20, 2) as volume
    from $transactions
    group by all
)
select month_start, currency,
       row_number() over (partition by month_start, currency order by volume desc, account_id)::integer as place,
       account_id, txn_count, volume,
       volume / nullif(sum(volume) over (partition by month_start, currency), 0) as volume_share
from volumes
qualify place <= 10
