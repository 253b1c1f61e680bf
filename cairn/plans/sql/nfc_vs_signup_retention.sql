-- nfc_vs_signup_retention: DuckDB reference over the raw tables registered as views.
with r as (select event_id, user_id, anonymous_id, coalesce(user_id, anonymous_id) as unified_user_id,
       case when lower(event_name) in ('page viewed', 'page_viewed') then 'page_viewed' when lower(event_name) in ('signup', 'sign_up') then 'user_signed_up' when lower(event_name) in ('add to cart', 'add_to_cart') then 'add_to_cart' when lower(event_name) in ('purchase', 'order_completed') then 'purchase' when lower(event_name) in ('login') then 'login' when lower(event_name) in ('nfc_tap', 'card_tap') then 'nfc_tap' when lower(event_name) in ('profile_view', 'profile viewed') then 'profile_view' else 'unknown_event' end as event_name_clean, timestamp, properties, _ingested_at from track_events),
d as (select * from r qualify row_number() over (partition by unified_user_id, event_name_clean, timestamp order by event_id) = 1),
j as (select *, case when json_valid(properties) then properties::json end as pj from d),
stg as (select event_id, user_id, anonymous_id, unified_user_id, event_name_clean, timestamp,
       case when json_type(pj, '$.page') = 'VARCHAR' or json_type(pj, '$.page') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(pj, '$.page') end as page, case when json_type(pj, '$.method') = 'VARCHAR' or json_type(pj, '$.method') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(pj, '$.method') end as signup_method, case when json_type(pj, '$.product_id') = 'VARCHAR' or json_type(pj, '$.product_id') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(pj, '$.product_id') end as product_id,
       case when json_type(pj, '$.order_id') = 'VARCHAR' or json_type(pj, '$.order_id') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(pj, '$.order_id') end as order_id, case when json_type(pj, '$.card_id') = 'VARCHAR' or json_type(pj, '$.card_id') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(pj, '$.card_id') end as card_id, case when json_type(pj, '$.profile_id') = 'VARCHAR' or json_type(pj, '$.profile_id') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(pj, '$.profile_id') end as profile_id,
       case when json_type(pj, '$.revenue') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(pj, '$.revenue')::double
            when json_type(pj, '$.revenue') = 'VARCHAR' then try_cast(json_extract_string(pj, '$.revenue') as double) end as revenue,
       properties, _ingested_at from j),
u as (select * from stg where unified_user_id is not null),
prof as (select unified_user_id, min(timestamp) as first_seen_at,
       max(case when event_name_clean = 'nfc_tap' then 1 else 0 end) as acquired_via_nfc from u group by 1),
fe as (select unified_user_id, event_name_clean as acquisition_event from
       (select unified_user_id, event_name_clean, row_number() over (partition by unified_user_id order by timestamp nulls first, event_id) as rn from u)
       where rn = 1),
profile as (select p.unified_user_id, p.first_seen_at, date_trunc('month', p.first_seen_at) as cohort_month, fe.acquisition_event,
       cast(p.acquired_via_nfc as bigint) as acquired_via_nfc from prof p join fe using (unified_user_id)),
users as (select * from profile where cohort_month is not null),
act as (select distinct unified_user_id, date_trunc('month', timestamp) as activity_month from u where timestamp is not null),
ca as (select users.*, (year(activity_month) * 12 + month(activity_month)) - (year(cohort_month) * 12 + month(cohort_month)) as m
       from users join act using (unified_user_id) where activity_month >= cohort_month),
sizes as (select cohort_month, acquisition_event, acquired_via_nfc, count(distinct unified_user_id) as cohort_users from users group by 1, 2, 3),
ret as (select cohort_month, acquisition_event, acquired_via_nfc, m, count(distinct unified_user_id) as retained_users from ca group by 1, 2, 3, 4),
lm as (select max(year(activity_month) * 12 + month(activity_month)) as last_m from act),
grid as (select f, o from (values (0), (1)) a(f), (values (1), (3), (6)) b(o)),
el as (select g.f, g.o, users.unified_user_id, year(users.cohort_month) * 12 + month(users.cohort_month) + g.o as target
       from grid g join users on users.acquired_via_nfc = g.f, lm where year(users.cohort_month) * 12 + month(users.cohort_month) + g.o <= lm.last_m),
rt as (select el.f, el.o, count(*) as eligible, count(*) filter (where exists (select 1 from act where act.unified_user_id = el.unified_user_id
         and year(act.activity_month) * 12 + month(act.activity_month) = el.target)) as retained from el group by 1, 2)
select cast(g.f as bigint) as acquired_via_nfc, cast(g.o as bigint) as months_since_acquisition, coalesce(rt.eligible, 0) as eligible_users,
       coalesce(rt.retained, 0) as retained_users,
       case when coalesce(rt.eligible, 0) > 0 then round(100.0 * rt.retained / rt.eligible, 2) end as retention_pct
from grid g left join rt on rt.f = g.f and rt.o = g.o
