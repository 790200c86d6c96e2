with carriers as (select object_key, line_no, written_at, line as message from archive_lines)
select * from $decoded where reason is null
