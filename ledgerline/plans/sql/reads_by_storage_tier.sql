with aged as (
    select r.*, cast(ts at time zone 'UTC' as date) - written_on as age_days
    from $logged_requests r
    left join $version_periods v
      on v.object_key = r.object_key and last_modified <= ts and ts < current_until and not is_delete_marker
    where bucket_name = 'private' and operation = 'REST.GET.OBJECT' and http_status between 200 and 299
)
select principal,
       case when age_days is null then 'UNKNOWN' when age_days < 30 then 'STANDARD'
            when age_days < 90 then 'STANDARD_IA' when age_days < 365 then 'GLACIER'
            else 'DEEP_ARCHIVE' end as storage_tier,
       count(*) as read_count, count(distinct object_key) as object_count,
       coalesce(sum(bytes_sent), 0)::bigint as bytes_sent
from aged
group by all
