-- stg_fx_rates: DuckDB reference over the raw tables registered as views.
select base_currency, target_currency, cast(rate as double) as exchange_rate,
       cast(date as date) as rate_date, ingested_at
from fx_quotes
