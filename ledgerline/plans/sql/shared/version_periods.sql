select *, cast(last_modified at time zone 'UTC' as date) as written_on,
       if(contains(object_key, '/'), split_part(object_key, '/', 1), '') as folder,
       lead(last_modified) over history as valid_to,
       lead(is_delete_marker) over history as ends_in_delete,
       coalesce(lead(last_modified) over history, timestamptz 'infinity') as current_until
from object_versions
window history as (partition by object_key order by last_modified, version_id)
