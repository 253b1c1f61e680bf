-- multi_currency_prices_by_run: DuckDB reference over the raw tables registered as views.
with a as (select distinct * from asset_quotes),
f as (select distinct * from fx_quotes),
r as (select ingested_at, rate from f where target_currency = 'ZAR'),
perf as (select a.* from a join r using (ingested_at) where a.market_cap_rank <= 10),
p as (select ingested_at, max(case when target_currency = 'ZAR' then rate end) as usd_to_zar,
       max(case when target_currency = 'GBP' then rate end) as usd_to_gbp,
       max(case when target_currency = 'EUR' then rate end) as usd_to_eur,
       max(case when target_currency = 'AUD' then rate end) as usd_to_aud,
       max(cast(date as date)) as rate_date from f group by ingested_at),
g as (select distinct * from global_snapshots),
m as (
select perf.ingested_at, perf.id as coin_id, perf.market_cap_rank, perf.symbol as coin_symbol, perf.name as coin_name,
       perf.current_price as current_price_usd, perf.price_change_percentage_24h as price_change_pct_24h,
       round(perf.current_price * p.usd_to_zar, 2) as price_zar, round(perf.current_price * p.usd_to_gbp, 2) as price_gbp,
       round(perf.current_price * p.usd_to_eur, 2) as price_eur, round(perf.current_price * p.usd_to_aud, 2) as price_aud,
       g.market_cap_percentage_btc as btc_dominance_pct, g.total_market_cap_usd,
       g.market_cap_change_percentage_24h as market_cap_change_pct_24h,
       p.usd_to_zar, p.usd_to_gbp, p.usd_to_eur, p.usd_to_aud, p.rate_date, current_date as ingestion_date
from perf join p using (ingested_at) join g using (ingested_at))
select * from m
