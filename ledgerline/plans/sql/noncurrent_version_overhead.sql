select folder,
       count(*) filter (valid_to is null and not is_delete_marker) as live_keys,
       coalesce(sum(size_bytes) filter (valid_to is null and not is_delete_marker), 0)::bigint as live_bytes,
       count(*) filter (valid_to is null and is_delete_marker) as deleted_keys,
       count(*) filter (valid_to is not null and not is_delete_marker) as noncurrent_versions,
       coalesce(sum(size_bytes) filter (valid_to is not null and not is_delete_marker), 0)::bigint as noncurrent_bytes,
       count(*) filter (is_delete_marker) as delete_markers
from $version_periods
group by folder
