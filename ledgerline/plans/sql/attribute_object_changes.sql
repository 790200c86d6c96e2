with requests as $logged_requests, pairs as (
    select version_id, request_id, principal, remote_ip,
           count(*) over (partition by version_id) as request_count,
           count(distinct [principal]) over (partition by version_id) as principals
    from object_versions v join requests r using (object_key)
    where bucket_name = 'private' and http_status between 200 and 299
      and operation = if(is_delete_marker, 'REST.DELETE.OBJECT', 'REST.PUT.OBJECT')
      and abs(epoch_us(ts) - epoch_us(last_modified)) <= 60000000
    qualify row_number() over (
        partition by version_id
        order by abs(epoch_us(ts) - epoch_us(last_modified)), log_object, line_no) = 1
)
select version_id, object_key, coalesce(request_count, 0) as request_count, request_id, principal, remote_ip,
       case when principals = 1 then 'attributed'
            when principals > 1 then 'ambiguous'
            when last_modified >= (select min(ts) from requests) then 'unlogged'
            else 'before_logs' end as outcome
from object_versions left join pairs using (version_id)
