select merchant_id, event_date as dt, count(*) as payment_count, count(distinct user_id) as user_count,
       coalesce(sum(amount) filter (state = 'finished'), 0)::decimal(20, 2) as finished_amount,
       coalesce(sum(amount) filter (state in ('created', 'active')), 0)::decimal(20, 2) as open_amount,
       count(*) - count(amount) as unreadable_count
from $typed_events
where type = 'transaction' and merchant_id is not null and event_date is not null
group by all
