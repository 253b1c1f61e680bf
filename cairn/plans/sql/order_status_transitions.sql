-- order_status_transitions: DuckDB reference over the raw tables registered as views.
with v as (select distinct * from shop_orders),
t as (select order_id, lower(financial_status) as to_status,
       lag(lower(financial_status)) over (partition by order_id order by cast(updated_at as timestamptz), _ingested_at, lower(financial_status)) as from_status from v)
select from_status, to_status, count(*) as transitions, count(distinct order_id) as orders from t group by 1, 2
