select object_key, min(l.written_at) as written_at, count(*) as line_count,
       sum(strlen(line))::bigint as payload_bytes
from archive_lines l
left join $archive_messages m using (object_key, line_no)
where object_key not in (select object_key from $archived)
group by object_key
having count(m.id) = count(*)
