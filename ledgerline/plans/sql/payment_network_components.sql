with recursive ties as materialized (
    select * from $links where events >= 3
), neighbours as materialized (
    select distinct a.merchant_id as here, b.merchant_id as there from ties a join ties b using (user_id)
), reach as (
    select here as merchant_id, here as origin from neighbours group by here having min(there) = here
    union
    select there, origin from reach join neighbours on here = merchant_id where there > origin
), merchants as (
    select merchant_id, min(origin) as component_id from reach group by all
), nodes as (
    select 'merchant' as node_kind, merchant_id as node_id, component_id from merchants
    union
    select 'user', user_id, component_id from ties join merchants using (merchant_id)
)
select *, count(*) filter (node_kind = 'user') over component as user_count,
       count(*) filter (node_kind = 'merchant') over component as merchant_count
from nodes
window component as (partition by component_id)
