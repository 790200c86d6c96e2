select * from $typed_events
