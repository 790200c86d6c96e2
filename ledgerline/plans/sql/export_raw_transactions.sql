select cast(created_at at time zone 'UTC' as date) as dt, * from bank_transactions
