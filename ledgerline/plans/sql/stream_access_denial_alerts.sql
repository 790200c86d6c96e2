with denials as (
    select *, epoch_us(ts) // 300000000 - unnest([0, 1]) as period_no
    from $logged_requests
    where http_status = 403 and remote_ip is not null
)
select remote_ip, to_timestamp(period_no * 300) as period_start, count(*) as denied_count,
       count(distinct object_key) as object_count, max(ts) as last_denied_at
from denials
group by all
having count(*) >= 5
