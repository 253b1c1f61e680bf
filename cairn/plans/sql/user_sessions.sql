-- user_sessions: DuckDB reference over the raw tables registered as views.
with r as (select event_id, user_id, anonymous_id, coalesce(user_id, anonymous_id) as unified_user_id,
       case when lower(event_name) in ('page viewed', 'page_viewed') then 'page_viewed' when lower(event_name) in ('signup', 'sign_up') then 'user_signed_up' when lower(event_name) in ('add to cart', 'add_to_cart') then 'add_to_cart' when lower(event_name) in ('purchase', 'order_completed') then 'purchase' when lower(event_name) in ('login') then 'login' when lower(event_name) in ('nfc_tap', 'card_tap') then 'nfc_tap' when lower(event_name) in ('profile_view', 'profile viewed') then 'profile_view' else 'unknown_event' end as event_name_clean, timestamp, properties, _ingested_at from track_events),
d as (select * from r qualify row_number() over (partition by unified_user_id, event_name_clean, timestamp order by event_id) = 1),
u as (select unified_user_id, event_name_clean, timestamp from d where unified_user_id is not null and timestamp is not null),
n as (select *, coalesce(timestamp - lag(timestamp) over (partition by unified_user_id order by timestamp) > interval 30 minutes, true) as new from u),
s as (select *, sum(new::int) over (partition by unified_user_id order by timestamp) as no from n)
select unified_user_id, min(timestamp) as session_start, max(timestamp) as session_end,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 as duration_seconds, count(*) as events,
       count(*) filter (event_name_clean = 'page_viewed') as page_views, count(*) filter (event_name_clean = 'nfc_tap') as card_taps,
       count(*) filter (event_name_clean = 'purchase') as purchases
from s group by unified_user_id, no
