with steps as (
    select *, epoch(created_at) - epoch(lag(created_at) over (partition by account_id order by created_at, id)) as pause
    from $published
), runs as (
    select *, count(*) filter (pause > 300) over (partition by account_id order by created_at, id) as run_no
    from steps
)
select account_id, min(created_at) as started_at, max(created_at) as ended_at, count(*) as txn_count,
       count(*) filter (transaction_type = 'withdraw') as withdraw_count
from runs
group by account_id, run_no
having count(*) >= 5
