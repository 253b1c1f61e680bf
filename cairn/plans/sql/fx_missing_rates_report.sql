-- fx_missing_rates_report: DuckDB reference over the raw tables registered as views.
with runs as (select ingested_at from asset_quotes union select ingested_at from fx_quotes),
want as (select ingested_at, cur as target_currency from runs, (values ('ZAR'), ('GBP'), ('EUR'), ('AUD')) v(cur)),
have as (select ingested_at, target_currency, count(*) as n, count(rate) as nn from fx_quotes group by 1, 2)
select w.ingested_at, w.target_currency, case when h.n is null then 'absent' else 'null_rate' end as problem
from want w left join have h using (ingested_at, target_currency)
where h.n is null or h.nn = 0
