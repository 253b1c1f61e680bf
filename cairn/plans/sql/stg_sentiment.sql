-- stg_sentiment: DuckDB reference over the raw tables registered as views.
select cast(value as bigint) as fear_greed_value, value_classification as sentiment_label,
       cast(timestamp as bigint) as unix_timestamp, cast(to_timestamp(cast(timestamp as bigint)) as date) as sentiment_date,
       ingested_at
from sentiment_readings
