-- profile_sync_batches: DuckDB reference over the raw tables registered as views.
with e as (select user_id, case when lower(event_name) in ('page viewed', 'page_viewed') then 'page_viewed' when lower(event_name) in ('signup', 'sign_up') then 'user_signed_up' when lower(event_name) in ('add to cart', 'add_to_cart') then 'add_to_cart' when lower(event_name) in ('purchase', 'order_completed') then 'purchase' when lower(event_name) in ('login') then 'login' when lower(event_name) in ('nfc_tap', 'card_tap') then 'nfc_tap' when lower(event_name) in ('profile_view', 'profile viewed') then 'profile_view' else 'unknown_event' end as event_name_clean, timestamp, cast(min(_ingested_at) as date) as load_day
           from track_events where user_id is not null group by all),
d as (select distinct user_id, load_day as sync_day from e)
select sync_day, d.user_id, case when sync_day = (select min(load_day) from e f where f.user_id = d.user_id) then 'insert' else 'update' end as change,
       min(timestamp) as first_seen_at, max(timestamp) as last_seen_at, count(*) as events,
       count(*) filter (event_name_clean = 'nfc_tap') as card_taps, count(*) filter (event_name_clean = 'purchase') as purchases
from d join e on e.user_id = d.user_id and load_day <= sync_day group by all
