-- fx_cross_rates: DuckDB reference over the raw tables registered as views.
with c as (select unnest(['ZAR', 'GBP', 'EUR', 'AUD']) as cur),
ok as (select distinct ingested_at, target_currency, rate from fx_quotes where base_currency = 'USD' and rate > 0 and isfinite(rate)),
direct as (select distinct ingested_at, base_currency, target_currency, rate from fx_direct_quotes where rate > 0 and isfinite(rate)),
pairs as (select i.ingested_at, b.cur as base_currency, t.cur as target_currency
          from (select distinct ingested_at from fx_quotes) i, c b, c t where b.cur <> t.cur)
select p.*, t.rate / b.rate as implied_rate, d.rate as direct_rate, d.rate / (t.rate / b.rate) as direct_to_implied
from pairs p left join ok b on b.ingested_at = p.ingested_at and b.target_currency = p.base_currency
left join ok t on t.ingested_at = p.ingested_at and t.target_currency = p.target_currency
left join direct d on d.ingested_at = p.ingested_at and d.base_currency = p.base_currency and d.target_currency = p.target_currency
