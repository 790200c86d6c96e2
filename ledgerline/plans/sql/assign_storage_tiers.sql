select object_key, version_id, size_bytes, (date '2025-04-01' - written_on)::integer as age_days,
       case when age_days < 30 then 'STANDARD' when age_days < 90 then 'STANDARD_IA'
            when age_days < 365 then 'GLACIER' else 'DEEP_ARCHIVE' end as storage_tier,
       written_on + case when age_days < 30 then 30 when age_days < 90 then 90 when age_days < 365 then 365 end
           as next_move_on
from $version_periods
where not is_delete_marker
  and last_modified <= timestamptz '2025-04-01 00:00:00+00' and current_until > timestamptz '2025-04-01 00:00:00+00'
