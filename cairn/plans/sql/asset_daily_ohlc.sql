-- asset_daily_ohlc: DuckDB reference over the raw tables registered as views.
with a as (select distinct id, ingested_at, current_price, market_cap from asset_quotes),
d as (select *, cast(cast(ingested_at as timestamptz) as date) as run_day from a),
o as (
select id as coin_id, run_day,
       (select x.current_price from d x where x.id = d0.id and x.run_day = d0.run_day and x.current_price is not null
        order by x.ingested_at limit 1) as open_usd,
       max(current_price) as high_usd, min(current_price) as low_usd,
       (select x.current_price from d x where x.id = d0.id and x.run_day = d0.run_day and x.current_price is not null
        order by x.ingested_at desc limit 1) as close_usd,
       avg(market_cap) as avg_market_cap_usd, count(distinct ingested_at) as runs
from d d0 group by id, run_day)
select * from o
