with cells as (
    select insert_no,
           unnest(['type', 'team_1', 'team_2', 'event_date', 'score', 'state']) as column_name,
           unnest([type, team_1, team_2, event_date, score, state]) as bad_value,
           unnest([255, 255, 255, 255, 50, 50]) as longest
    from payment_event_inserts
)
select insert_no, column_name, 'too_long' as violation, bad_value
from cells where replace(bad_value[longest + 1:], ' ', '') != ''
union all
select insert_no, 'state', 'bad_state', state
from payment_event_inserts where state not in ('created', 'active', 'finished')
