with visits as (
    select account_id, date_trunc('week', dt)::date as monday,
           min(monday) over (partition by account_id) as cohort_week
    from $transactions
), cohorts as (
    select cohort_week, count(distinct account_id) as cohort_size from visits group by all
)
select cohort_week, ((monday - cohort_week) // 7)::integer as week_no, cohort_size,
       count(distinct account_id) as active_accounts, active_accounts / cohort_size as retention
from visits
join cohorts using (cohort_week)
group by cohort_week, week_no, cohort_size
