-- sentiment_zone_monthly: DuckDB reference over the raw tables registered as views.
with s as (select cast(value as bigint) as v, value_classification as label, cast(to_timestamp(cast(timestamp as bigint)) as date) as sentiment_date,
       ingested_at from sentiment_readings),
sds as (select sentiment_date, arg_max(v, ingested_at) as fear_greed_value, arg_max(label, ingested_at) as sentiment_label,
       count(distinct ingested_at) as runs_reporting, count(distinct v) as distinct_values from s group by 1),
z as (select date_trunc('month', sentiment_date) as month, case when fear_greed_value >= 75 then 'Extreme Greed' when fear_greed_value >= 55 then 'Greed' when fear_greed_value >= 45 then 'Neutral'
         when fear_greed_value >= 25 then 'Fear' else 'Extreme Fear' end as sentiment_zone from sds),
c as (select month, sentiment_zone, count(*) as days from z group by 1, 2)
select cast(month as date) as month, sentiment_zone, days,
       round(100.0 * days / sum(days) over (partition by month), 2) as share_pct from c
