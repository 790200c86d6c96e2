with sized as (select *, count(*) over (partition by merchant_id) as customers from $links)
select a.merchant_id as merchant_a, b.merchant_id as merchant_b, count(*) as shared_users,
       count(*) / (max(a.customers) + max(b.customers) - count(*)) as overlap
from sized a
join sized b on a.user_id = b.user_id and a.merchant_id < b.merchant_id
group by all
having count(*) >= 3
