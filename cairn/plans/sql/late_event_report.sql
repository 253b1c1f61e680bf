-- late_event_report: DuckDB reference over the raw tables registered as views.
with e as (select distinct event_id, timestamp, _ingested_at from track_events where timestamp is not null)
select cast(timestamp as date) as day, count(distinct event_id) as events,
       count(distinct event_id) filter (where _ingested_at - timestamp > interval 24 hours) as late_events,
       count(distinct event_id) filter (where _ingested_at < timestamp) as skewed_events,
       max(epoch_us(_ingested_at) - epoch_us(timestamp)) / 3600000000.0 as max_lag_hours
from e group by 1
