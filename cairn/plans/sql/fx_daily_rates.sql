-- fx_daily_rates: DuckDB reference over the raw tables registered as views.
with fxd as (select cast(date as date) as rate_date, target_currency, arg_max(rate, ingested_at) as exchange_rate,
       count(distinct ingested_at) as runs from fx_quotes where rate is not null group by 1, 2)
select * from fxd
