-- sentiment_next_day_move: DuckDB reference over the raw tables registered as views.
with s as (select cast(value as bigint) as v, value_classification as label, cast(to_timestamp(cast(timestamp as bigint)) as date) as sentiment_date,
       ingested_at from sentiment_readings),
sds as (select sentiment_date, arg_max(v, ingested_at) as fear_greed_value, arg_max(label, ingested_at) as sentiment_label,
       count(distinct ingested_at) as runs_reporting, count(distinct v) as distinct_values from s group by 1),
g as (select distinct * from global_snapshots),
d as (select *, cast(cast(ingested_at as timestamptz) as date) as run_day from g),
dom as (select run_day, count(distinct ingested_at) as runs, avg(market_cap_percentage_btc) as avg_btc_dominance_pct,
       avg(market_cap_percentage_eth) as avg_eth_dominance_pct, min(total_market_cap_usd) as min_total_market_cap_usd,
       max(total_market_cap_usd) as max_total_market_cap_usd, arg_max(total_market_cap_usd, ingested_at) as close_total_market_cap_usd
from d group by run_day)
select sds.sentiment_date, sds.fear_greed_value, case when sds.fear_greed_value >= 75 then 'Extreme Greed' when sds.fear_greed_value >= 55 then 'Greed' when sds.fear_greed_value >= 45 then 'Neutral'
         when sds.fear_greed_value >= 25 then 'Fear' else 'Extreme Fear' end as sentiment_zone,
       d0.close_total_market_cap_usd,
       100.0 * d1.close_total_market_cap_usd / d0.close_total_market_cap_usd - 100.0 as next_day_change_pct
from sds left join dom d0 on d0.run_day = sds.sentiment_date left join dom d1 on d1.run_day = sds.sentiment_date + 1
