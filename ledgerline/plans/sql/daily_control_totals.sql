with tagged as (
    select 'table' as origin, dt, currency, amount from $transactions
    union all select 'topic', dt, coalesce(currency, 'USD'), amount from $published
    union all select 'archive', dt, coalesce(currency, 'USD'), amount from $archived
)
select dt, currency,
       count(*) filter (origin = 'table') as table_count,
       count(*) filter (origin = 'topic') as topic_count,
       count(*) filter (origin = 'archive') as archive_count,
       sum(if(origin = 'table', amount, 0))::decimal(20, 2) as table_amount,
       sum(if(origin = 'topic', amount, 0))::decimal(20, 2) as topic_amount,
       sum(if(origin = 'archive', amount, 0))::decimal(20, 2) as archive_amount,
       table_count = topic_count and table_count = archive_count
           and table_amount = topic_amount and table_amount = archive_amount as balanced
from tagged
group by dt, currency
