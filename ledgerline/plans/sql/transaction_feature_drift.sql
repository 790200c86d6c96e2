with dated as (
    select *, if(created_at >= timestamptz '2025-03-01 00:00:00+00', date_trunc('week', dt)::date, null) as week_start
    from $transactions
), cuts as (
    select currency, [amounts[(k * len(amounts) + 9) // 10] for k in range(1, 10)] as cuts
    from (select currency, list(amount order by amount) as amounts from dated where week_start is null group by all)
), counts as (
    select week_start, feature, bin, count(*) as n
    from (
        select week_start, unnest(['currency', 'transaction_type', 'hour', 'amount']) as feature,
               unnest([currency, transaction_type, hour(created_at at time zone 'UTC')::text,
                       coalesce(len([cut for cut in cuts if cut < amount]), -1)::text]) as bin
        from dated left join cuts using (currency))
    group by all
), bins as (
    select weeks.week_start, feature, bin, sum(if(counts.week_start is null, 0, n)) as in_week,
           sum(if(counts.week_start is null, n, 0)) as in_baseline
    from (select distinct week_start from counts where week_start is not null) weeks
    join counts on counts.week_start is null or counts.week_start = weeks.week_start
    group by all
), shares as (
    select *, (in_week + 0.5e0) / sum(in_week + 0.5e0) over each_week as w,
           (in_baseline + 0.5e0) / sum(in_baseline + 0.5e0) over each_week as b
    from bins
    window each_week as (partition by week_start, feature)
)
select week_start, feature, sum(in_week)::bigint as txn_count, sum((w - b) * ln(w / b)) as drift
from shares
group by all
having sum(in_baseline) > 0
