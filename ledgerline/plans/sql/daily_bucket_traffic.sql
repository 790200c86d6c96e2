select cast(ts at time zone 'UTC' as date) as dt, bucket_name, principal, action_name,
       count(*) as request_count, count(*) filter (http_status = 403) as denied_count,
       count(*) filter (http_status // 100 = 5) as server_error_count,
       count(distinct object_key) as object_count, coalesce(sum(bytes_sent), 0)::bigint as bytes_sent
from $logged_requests
group by all
