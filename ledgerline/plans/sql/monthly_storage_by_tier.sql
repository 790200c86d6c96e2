with snapshots as (
    select unnest(generate_series(date '2023-11-01', date '2025-04-01', interval 1 month)) as midnight
)
select midnight::date as snapshot_date, folder,
       case when midnight::date - written_on < 30 then 'STANDARD'
            when midnight::date - written_on < 90 then 'STANDARD_IA'
            when midnight::date - written_on < 365 then 'GLACIER' else 'DEEP_ARCHIVE' end as storage_tier,
       count(*) as object_count, coalesce(sum(size_bytes), 0)::bigint as total_bytes
from snapshots
join $version_periods
  on last_modified <= midnight at time zone 'UTC' and current_until > midnight at time zone 'UTC'
where not is_delete_marker
group by all
