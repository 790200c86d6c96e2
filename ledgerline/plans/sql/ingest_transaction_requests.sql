select request_id,
       (select coalesce(max(id), 0) from bank_transactions)
           + row_number() over (order by received_at, request_id) as id,
       account_id, amount, currency, transaction_type, description, created_at, 'pending' as status
from $request_verdicts
where reason is null
