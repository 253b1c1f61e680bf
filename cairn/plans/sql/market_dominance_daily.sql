-- market_dominance_daily: DuckDB reference over the raw tables registered as views.
with g as (select distinct * from global_snapshots),
d as (select *, cast(cast(ingested_at as timestamptz) as date) as run_day from g),
dom as (select run_day, count(distinct ingested_at) as runs, avg(market_cap_percentage_btc) as avg_btc_dominance_pct,
       avg(market_cap_percentage_eth) as avg_eth_dominance_pct, min(total_market_cap_usd) as min_total_market_cap_usd,
       max(total_market_cap_usd) as max_total_market_cap_usd, arg_max(total_market_cap_usd, ingested_at) as close_total_market_cap_usd
from d group by run_day)
select * from dom
