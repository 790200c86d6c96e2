select *, 'table' as origin from bank_transactions
union all
select id, account_id, amount, currency, transaction_type, description, created_at, status, 'archive'
from $archived
where id not in (select id from bank_transactions)
