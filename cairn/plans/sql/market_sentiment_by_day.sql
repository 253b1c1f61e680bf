-- market_sentiment_by_day: DuckDB reference over the raw tables registered as views.
with s as (select cast(value as bigint) as v, value_classification as label, cast(to_timestamp(cast(timestamp as bigint)) as date) as sentiment_date,
       ingested_at from sentiment_readings),
sds as (select sentiment_date, arg_max(v, ingested_at) as fear_greed_value, arg_max(label, ingested_at) as sentiment_label,
       count(distinct ingested_at) as runs_reporting, count(distinct v) as distinct_values from s group by 1),
g as (select distinct * from global_snapshots),
gd as (select *, cast(cast(ingested_at as timestamptz) as date) as run_day,
       row_number() over (partition by cast(cast(ingested_at as timestamptz) as date) order by ingested_at desc) as rn from g)
select sds.sentiment_date, sds.fear_greed_value, sds.sentiment_label, case when sds.fear_greed_value >= 75 then 'Extreme Greed' when sds.fear_greed_value >= 55 then 'Greed' when sds.fear_greed_value >= 45 then 'Neutral'
         when sds.fear_greed_value >= 25 then 'Fear' else 'Extreme Fear' end as sentiment_zone,
       gd.ingested_at as context_run, gd.total_market_cap_usd, gd.total_volume_usd,
       gd.market_cap_percentage_btc as btc_dominance_pct, gd.market_cap_percentage_eth as eth_dominance_pct,
       gd.market_cap_change_percentage_24h as market_cap_change_pct_24h,
       case when sds.fear_greed_value < 25 and gd.market_cap_change_percentage_24h < 0 then 'High Capitulation Risk'
         when sds.fear_greed_value > 75 and gd.market_cap_change_percentage_24h > 0 then 'Overheating Market' else 'Normal Conditions' end as market_risk_signal
from sds left join (select * from gd where rn = 1) gd on gd.run_day = sds.sentiment_date
