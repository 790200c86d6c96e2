with wanted as (
    select object_key, version_id as target_version_id, size_bytes
    from $version_periods
    where not is_delete_marker and last_modified <= timestamptz '2025-02-15 12:00:00+00'
      and current_until > timestamptz '2025-02-15 12:00:00+00'
), present as (
    select object_key, version_id as current_version_id
    from $version_periods
    where not is_delete_marker and last_modified <= timestamptz '2025-04-01 00:00:00+00'
      and current_until > timestamptz '2025-04-01 00:00:00+00'
)
select object_key,
       case when target_version_id is null then 'delete' when current_version_id is null then 'undelete'
            else 'revert' end as restore_action,
       target_version_id, current_version_id, coalesce(size_bytes, 0) as copy_bytes
from wanted
full join present using (object_key)
where target_version_id is distinct from current_version_id
