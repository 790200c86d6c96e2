select v.request_id, v.reason, a.account_id, a.amount, a.currency, a.transaction_type, a.description
from $request_verdicts v
left join $request_verdicts a on a.request_id = v.request_id and a.reason is null
