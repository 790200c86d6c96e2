select g.*, r.line, r.ts, r.http_status
from $logged_requests r
join (select distinct * from access_grants) g
  on g.principal in ('*', r.principal)
 and g.bucket_name in ('*', r.bucket_name)
 and g.action_name in ('*', r.action_name)
 and starts_with(coalesce(r.object_key, ''), g.key_prefix)
 and (not g.needs_endpoint or starts_with(r.remote_ip, '10.'))
