-- mart_market_sentiment: DuckDB reference over the raw tables registered as views.
with s as (select * from sentiment_readings where ingested_at = (select max(ingested_at) from sentiment_readings)),
g as (select * from global_snapshots where ingested_at = (select max(ingested_at) from global_snapshots))
select cast(s.value as bigint) as fear_greed_value, s.value_classification as sentiment_label,
       case when cast(s.value as bigint) >= 75 then 'Extreme Greed' when cast(s.value as bigint) >= 55 then 'Greed' when cast(s.value as bigint) >= 45 then 'Neutral'
         when cast(s.value as bigint) >= 25 then 'Fear' else 'Extreme Fear' end as sentiment_zone,
       cast(to_timestamp(cast(s.timestamp as bigint)) as date) as sentiment_date,
       g.total_market_cap_usd, g.total_volume_usd, g.market_cap_percentage_btc as btc_dominance_pct,
       g.market_cap_percentage_eth as eth_dominance_pct, g.market_cap_change_percentage_24h as market_cap_change_pct_24h,
       case when cast(s.value as bigint) < 25 and g.market_cap_change_percentage_24h < 0 then 'High Capitulation Risk'
         when cast(s.value as bigint) > 75 and g.market_cap_change_percentage_24h > 0 then 'Overheating Market' else 'Normal Conditions' end as market_risk_signal,
       current_date as ingestion_date
from s cross join g
