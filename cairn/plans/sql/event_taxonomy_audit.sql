-- event_taxonomy_audit: DuckDB reference over the raw tables registered as views.
select event_name, case when lower(event_name) in ('page viewed', 'page_viewed') then 'page_viewed' when lower(event_name) in ('signup', 'sign_up') then 'user_signed_up' when lower(event_name) in ('add to cart', 'add_to_cart') then 'add_to_cart' when lower(event_name) in ('purchase', 'order_completed') then 'purchase' when lower(event_name) in ('login') then 'login' when lower(event_name) in ('nfc_tap', 'card_tap') then 'nfc_tap' when lower(event_name) in ('profile_view', 'profile viewed') then 'profile_view' else 'unknown_event' end as event_name_clean, count(*) as raw_rows,
       count(distinct coalesce(user_id, anonymous_id)) as users
from track_events group by event_name
