select version_id, object_key,
       row_number() over (partition by object_key order by last_modified, version_id) as version_no,
       last_modified as valid_from, valid_to,
       case ends_in_delete when true then 'delete' when false then 'overwrite' end as ended_by, size_bytes
from $version_periods
where not is_delete_marker
