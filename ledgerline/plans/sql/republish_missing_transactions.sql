select * replace (date_trunc('second', created_at) as created_at)
from bank_transactions
where id not in (select id from $published)
