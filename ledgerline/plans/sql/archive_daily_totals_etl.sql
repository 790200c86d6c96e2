select * exclude (new_count) from $archive_totals
