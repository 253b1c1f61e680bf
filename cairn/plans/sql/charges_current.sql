-- charges_current: DuckDB reference over the raw tables registered as views.
with cc as (select * exclude (rn) from (select *, row_number() over (partition by charge_id order by _ingested_at desc) as rn
       from card_charges) where rn = 1)
select * from cc
