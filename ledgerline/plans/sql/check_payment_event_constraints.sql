select * from $event_violations
