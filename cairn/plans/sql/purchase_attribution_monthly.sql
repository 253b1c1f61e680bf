-- purchase_attribution_monthly: DuckDB reference over the raw tables registered as views.
with s as materialized (select * from {stg_events} where unified_user_id is not null and timestamp is not null),
p as (select unified_user_id, timestamp, event_id, revenue from s where event_name_clean = 'purchase' and revenue > 0 and isfinite(revenue)),
m as (select p.event_id, date_trunc('month', p.timestamp) as month, p.revenue, coalesce(t.event_name_clean, 'none') as touch,
             row_number() over (partition by p.event_id, p.unified_user_id, p.timestamp order by t.timestamp, t.event_id) as nth,
             count(*) over (partition by p.event_id, p.unified_user_id, p.timestamp) as n
      from p left join s t on t.unified_user_id = p.unified_user_id and t.event_name_clean in ('nfc_tap', 'profile_view', 'page_viewed')
           and t.timestamp < p.timestamp and t.timestamp >= p.timestamp - interval 720 hours)
select month, touch, count(distinct event_id) as purchases, coalesce(sum(revenue) filter (nth = 1), 0) as first_touch_revenue,
       coalesce(sum(revenue) filter (nth = n), 0) as last_touch_revenue, sum(revenue / n) as shared_revenue
from m group by 1, 2
