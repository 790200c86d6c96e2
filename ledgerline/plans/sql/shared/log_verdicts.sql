with matched as (
    select *, regexp_extract(
        line,
        '^[^ ]+ ([^ ]+) \[(\d\d/[A-Z][a-z][a-z]/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\] ([^ ]+) ([^ ]+) ([^ ]+) '
        || '([^ ]+) ([^ ]+) "[^"]*" (\d{3}|-) [^ ]+ (\d{1,18}|-)(?: |\z)',
        ['bucket', 'stamp', 'ip', 'requester', 'request_id', 'operation', 'name', 'status', 'sent']) as f
    from access_log_lines
)
select log_object, line_no, line,
       nullif(f.request_id, '-') as request_id,
       try_strptime(f.stamp, '%d/%b/%Y:%H:%M:%S %z') as ts,
       nullif(f.bucket, '-') as bucket_name,
       nullif(f.ip, '-') as remote_ip,
       if(contains(f.requester, '/'), split_part(f.requester, '/', 2), nullif(f.requester, '-')) as principal,
       case f.operation
            when 'REST.GET.OBJECT' then 'GetObject'
            when 'REST.PUT.OBJECT' then 'PutObject'
            when 'REST.PUT.ACL' then 'PutObjectAcl'
            when 'REST.DELETE.OBJECT' then 'DeleteObject'
            when 'REST.GET.BUCKET' then 'ListBucket'
            else nullif(f.operation, '-')
       end as action_name,
       nullif(f.name, '-') as object_key,
       try_cast(nullif(f.status, '-') as integer) as http_status,
       try_cast(nullif(f.sent, '-') as bigint) as bytes_sent,
       f.operation
from matched
