with labels as (
    select txn_id as id, is_fraud from fraud_labels
    where is_fraud is not null and txn_id in (select id from bank_transactions)
    qualify row_number() over (partition by txn_id order by labelled_at desc, is_fraud desc) = 1
), alerts as (
    select 'amount_outliers' as rule_name, id from $amount_outliers
    union all select 'double_submitted_transactions', id from $double_submitted_transactions
    union all select 'dormant_account_reactivations', id from $dormant_account_reactivations
    union all select 'pass_through_deposits', deposit_id from $pass_through_deposits
    union all select 'split_deposit_alerts', id from $split_deposit_alerts
), rules as (
    select unnest(['amount_outliers', 'double_submitted_transactions', 'dormant_account_reactivations',
                   'pass_through_deposits', 'split_deposit_alerts', 'any']) as rule_name
)
select rule_name, count(id) as flagged_count, count(is_fraud) as labelled_count,
       count(*) filter (is_fraud) as fraud_count,
       count(*) filter (is_fraud and hits = 1) as sole_fraud_count,
       fraud_count / nullif(labelled_count, 0) as rule_precision,
       fraud_count / nullif((select count(*) from labels where is_fraud), 0) as rule_recall
from rules
left join (select * from alerts union select 'any', id from alerts) using (rule_name)
left join (select id, count(*) as hits from alerts group by id) using (id)
left join labels using (id)
group by rule_name
