select log_object, line_no, if(ts is null, 'malformed', null) as reason, request_id, ts, bucket_name,
       remote_ip, principal, action_name, object_key, http_status, bytes_sent
from access_log_lines
left join (select * from $log_verdicts where ts is not null) using (log_object, line_no)
