-- stg_markets: DuckDB reference over the raw tables registered as views.
select id as coin_id, symbol as coin_symbol, name as coin_name, current_price as current_price_usd,
       market_cap as market_cap_usd, market_cap_rank, total_volume as total_volume_usd, high_24h as high_24h_usd,
       low_24h as low_24h_usd, price_change_24h as price_change_24h_usd,
       price_change_percentage_24h as price_change_pct_24h, market_cap_change_24h as market_cap_change_24h_usd,
       market_cap_change_percentage_24h as market_cap_change_pct_24h, circulating_supply, total_supply, max_supply,
       ath as all_time_high_usd, atl as all_time_low_usd, last_updated, ingested_at, current_date as ingestion_date
from asset_quotes
