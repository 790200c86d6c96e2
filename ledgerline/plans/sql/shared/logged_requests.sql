select * from $log_verdicts
where ts is not null
qualify row_number() over (partition by line order by log_object, line_no) = 1
