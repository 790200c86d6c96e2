select * replace (coalesce(currency, 'USD') as currency),
       cast(created_at at time zone 'UTC' as date) as dt,
       epoch_us(created_at) as micros
from bank_transactions
