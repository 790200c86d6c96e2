select user_id, merchant_id, count(*) as events, count(*) filter (type = 'chargeback') as chargebacks
from $typed_events
where user_id is not null and merchant_id is not null
group by all
