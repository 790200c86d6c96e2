with medians as (
    select account_id, currency, list_sort(list(amount))[(count(*) + 1) // 2] as median_amount
    from $transactions
    group by account_id, currency
    having count(*) >= 10
), spreads as (
    select account_id, currency, median_amount,
           list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2] as median_deviation
    from $transactions
    join medians using (account_id, currency)
    group by account_id, currency, median_amount
)
select id, account_id, currency, amount, median_amount, median_deviation,
       (amount - median_amount) / median_deviation as deviations
from $transactions
join spreads using (account_id, currency)
where median_deviation > 0 and amount - median_amount > 10 * median_deviation
