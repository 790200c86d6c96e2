select d.id as deposit_id, d.account_id, d.currency, d.amount as deposit_amount, count(*) as withdraw_count,
       sum(w.amount)::decimal(20, 2) as withdrawn_amount, max(w.created_at) as last_withdraw_at
from $transactions d
join $transactions w using (account_id, currency)
where d.transaction_type = 'deposit' and d.amount > 0 and w.transaction_type = 'withdraw' and w.amount > 0
  and w.micros - d.micros between 1 and 3600000000
group by all
having 5 * sum(w.amount) >= 4 * d.amount
