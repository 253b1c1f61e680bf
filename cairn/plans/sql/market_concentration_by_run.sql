-- market_concentration_by_run: DuckDB reference over the raw tables registered as views.
with a as (select distinct ingested_at, id, market_cap from asset_quotes
           where market_cap is not null and not (isnan(market_cap) or cast(market_cap as varchar) in ('nan', '-nan'))),
r as (select *, row_number() over (partition by ingested_at order by market_cap desc, id) as rk from a)
select ingested_at, count(*) as assets, sum(market_cap) as total_market_cap_usd,
       100.0 * sum(market_cap) filter (where rk <= 10) / sum(market_cap) as top10_share_pct,
       10000.0 * sum(market_cap * market_cap) / (sum(market_cap) * sum(market_cap)) as hhi
from r group by ingested_at
