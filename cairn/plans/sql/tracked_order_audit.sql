-- tracked_order_audit: DuckDB reference over the raw tables registered as views.
with e as (select order_id, revenue, row_number() over (partition by order_id order by timestamp nulls last, event_id) as rn,
                  count(*) over (partition by order_id) as n
           from {stg_events} where event_name_clean = 'purchase' and order_id is not null),
o as (select order_id, coalesce(cast(total_price as double), 0) as order_total from {orders_current}),
b as (select coalesce(o.order_id, e.order_id) as order_id, n, order_total, revenue, o.order_id is not null as sold
      from o full join (select * from e where rn = 1) e on e.order_id = o.order_id)
select order_id, case when n is null then 'untracked' when not sold then 'unknown_order' when abs(order_total - revenue) < 0.005 then 'agrees' else 'differs' end as outcome,
       coalesce(n, 0) as tracked_events, order_total, revenue as tracked_revenue from b
