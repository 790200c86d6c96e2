with uses as (
    select *, count(*) over (partition by line) as covering from $coverage where http_status between 200 and 299
)
select g.*, count(line) as request_count, count(*) filter (covering = 1) as sole_count, max(ts) as last_used
from (select distinct * from access_grants) g
left join uses using (origin, principal, bucket_name, key_prefix, action_name, needs_endpoint)
group by all
