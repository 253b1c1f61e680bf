-- sentiment_daily_series: DuckDB reference over the raw tables registered as views.
with s as (select cast(value as bigint) as v, value_classification as label, cast(to_timestamp(cast(timestamp as bigint)) as date) as sentiment_date,
       ingested_at from sentiment_readings),
sds as (select sentiment_date, arg_max(v, ingested_at) as fear_greed_value, arg_max(label, ingested_at) as sentiment_label,
       count(distinct ingested_at) as runs_reporting, count(distinct v) as distinct_values from s group by 1)
select * from sds
