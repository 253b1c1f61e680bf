-- asset_performance_by_run: DuckDB reference over the raw tables registered as views.
with a as (select distinct * from asset_quotes),
r as (select distinct ingested_at, rate from (select distinct * from fx_quotes) where target_currency = 'ZAR')
select a.ingested_at, a.id as coin_id, a.symbol as coin_symbol, a.name as coin_name, a.market_cap_rank,
       a.current_price as current_price_usd, a.high_24h as high_24h_usd, a.low_24h as low_24h_usd,
       a.market_cap as market_cap_usd, a.total_volume as total_volume_usd,
       round(a.current_price * r.rate, 2) as current_price_zar, round(a.market_cap * r.rate, 2) as market_cap_zar,
       a.price_change_percentage_24h as price_change_pct_24h,
       a.market_cap_change_percentage_24h as market_cap_change_pct_24h,
       case when (isnan(a.price_change_percentage_24h) or cast(a.price_change_percentage_24h as varchar) in ('nan', '-nan')) then 'Strong Loser' when a.price_change_percentage_24h >= 10 then 'Strong Gainer' when a.price_change_percentage_24h >= 2 then 'Gainer'
         when a.price_change_percentage_24h >= -2 then 'Stable' when a.price_change_percentage_24h >= -10 then 'Loser' else 'Strong Loser' end as performance_category,
       a.circulating_supply, a.total_supply, a.max_supply, a.ath as all_time_high_usd,
       a.atl as all_time_low_usd, current_date as ingestion_date
from a join r on a.ingested_at = r.ingested_at
