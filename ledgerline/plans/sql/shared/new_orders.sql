select * from $sale_verdicts
where reason is null
qualify id is null
     or row_number() over (partition by id order by insert_no) = 1 and id not in (select id from sale)
