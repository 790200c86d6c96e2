select id, account_id, amount, currency, transaction_type, description, created_at, status from $published
