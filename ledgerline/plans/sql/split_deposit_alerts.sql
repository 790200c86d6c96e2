select id, account_id, created_at, count(*) over last_day as deposit_count,
       sum(amount) over last_day::decimal(20, 2) as total_amount, min(created_at) over last_day as first_at
from $transactions
where transaction_type = 'deposit' and currency = 'USD' and amount > 0 and amount < 10000
window last_day as (partition by account_id order by micros range 86400000000 preceding)
qualify deposit_count >= 3 and total_amount >= 10000
