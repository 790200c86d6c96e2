select dt, id, account_id, amount, currency, transaction_type, description, created_at, status,
       object_key, line_no, copies
from $archived
