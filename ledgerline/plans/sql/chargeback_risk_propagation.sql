with recursive directed as (
    select 'user' as node_kind, user_id as node_id, 'merchant' as to_kind, merchant_id as to_id, events,
           coalesce(sum(chargebacks) over (partition by merchant_id) / nullif(sum(chargebacks) over (), 0), 0) as base
    from $links
    union all
    select 'merchant', merchant_id, 'user', user_id, events, 0 from $links
), arcs as materialized (
    select *, events / sum(events) over (partition by node_kind, node_id) as portion from directed
), steps as (
    select distinct 0 as step, to_kind as node_kind, to_id as node_id, base as risk from arcs
    union all
    select step + 1, to_kind, to_id, 0.15 * max(base) + 0.85 * sum(risk * portion)
    from steps
    join arcs using (node_kind, node_id)
    where step < 10
    group by step, to_kind, to_id
)
select node_kind, node_id, risk from steps where step = 10
