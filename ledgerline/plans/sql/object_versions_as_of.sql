select object_key, version_id, last_modified, size_bytes
from $version_periods
where not is_delete_marker
  and last_modified <= timestamptz '2025-02-15 12:00:00+00' and current_until > timestamptz '2025-02-15 12:00:00+00'
