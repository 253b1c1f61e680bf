-- stg_global_market: DuckDB reference over the raw tables registered as views.
select active_cryptocurrencies, total_market_cap_usd, total_volume_usd,
       market_cap_percentage_btc as btc_dominance_pct, market_cap_percentage_eth as eth_dominance_pct,
       market_cap_change_percentage_24h as market_cap_change_pct_24h, ingested_at, current_date as ingestion_date
from global_snapshots
