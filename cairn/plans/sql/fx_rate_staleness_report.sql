-- fx_rate_staleness_report: DuckDB reference over the raw tables registered as views.
select ingested_at, cast(cast(ingested_at as timestamptz) as date) as run_date, max(cast(date as date)) as rate_date,
       cast(cast(cast(ingested_at as timestamptz) as date) - max(cast(date as date)) as bigint) as lag_days,
       cast(cast(ingested_at as timestamptz) as date) - max(cast(date as date)) > 0 as stale
from fx_quotes group by ingested_at
