select log_object, line_no, ts, principal, bucket_name, action_name, object_key, http_status,
       case when line in (select line from $coverage where origin = 'role') then 'role_grant'
            when line in (select line from $coverage where origin = 'bucket') then 'bucket_grant_only'
            else 'no_grant' end as access_label
from $logged_requests
