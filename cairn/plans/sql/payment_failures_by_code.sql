-- payment_failures_by_code: DuckDB reference over the raw tables registered as views.
with cc as (select * exclude (rn) from (select *, row_number() over (partition by charge_id order by _ingested_at desc) as rn
       from card_charges) where rn = 1)
select date_trunc('month', cast(created || '+00:00' as timestamptz)) as month, failure_code, count(*) as failures,
       count(distinct customer_id) as customers, sum(amount) / 100.0 as amount_usd
from cc where lower(status) = 'failed' group by 1, 2
