-- top_assets_by_market_cap: DuckDB reference over the raw tables registered as views.
with a as (select distinct * from asset_quotes where market_cap is not null),
n as (select *, row_number() over (partition by ingested_at order by market_cap desc, id) as position from a)
select ingested_at, position, id as coin_id, market_cap as market_cap_usd, current_price as current_price_usd
from n where position <= 100
