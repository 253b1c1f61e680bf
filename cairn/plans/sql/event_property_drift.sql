-- event_property_drift: DuckDB reference over the raw tables registered as views.
with r as (select any_value(event_name) as event_name, any_value(properties) as properties, min(_ingested_at) as loaded from track_events
           where json_valid(properties) and json_type(case when json_valid(properties) then properties end) = 'OBJECT' group by event_id),
f as (select case when lower(event_name) in ('page viewed', 'page_viewed') then 'page_viewed' when lower(event_name) in ('signup', 'sign_up') then 'user_signed_up' when lower(event_name) in ('add to cart', 'add_to_cart') then 'add_to_cart' when lower(event_name) in ('purchase', 'order_completed') then 'purchase' when lower(event_name) in ('login') then 'login' when lower(event_name) in ('nfc_tap', 'card_tap') then 'nfc_tap' when lower(event_name) in ('profile_view', 'profile viewed') then 'profile_view' else 'unknown_event' end as event_name_clean,
             unnest(map_entries(cast(properties::json as map(varchar, json))), recursive := true), loaded from r)
select event_name_clean, key as property,
       case coalesce(json_type(value), 'NULL') when 'VARCHAR' then 'string' when 'BOOLEAN' then 'boolean' when 'OBJECT' then 'object' when 'ARRAY' then 'array' when 'NULL' then 'null' else 'number' end as json_type,
       count(*) as events, min(loaded) as first_loaded_at, max(loaded) as last_loaded_at
from f group by 1, 2, 3
