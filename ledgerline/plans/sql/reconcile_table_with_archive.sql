select id, coalesce(a.copies, 0) as archive_copies,
       case when a.id is null then 'missing_in_archive'
            when t.id is null then 'missing_in_table'
            when a.copies > 1 then 'duplicated'
            when (t.account_id, t.amount, t.currency, t.transaction_type, t.description, t.created_at, t.status)
                 is distinct from
                 (a.account_id, a.amount, a.currency, a.transaction_type, a.description, a.created_at, a.status)
                 then 'mismatch'
            else 'ok'
       end as outcome
from bank_transactions t
full join $archived a using (id)
