select * from $archive_totals
