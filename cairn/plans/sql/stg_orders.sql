-- stg_orders: DuckDB reference over the raw tables registered as views.
with oc as (select * exclude (rn) from (select *, row_number() over (partition by order_id order by cast(updated_at as timestamptz) desc) as rn
       from shop_orders) where rn = 1),
so as (select order_id, order_number, customer_id, coalesce(customer_email, 'unknown') as customer_email,
       lower(financial_status) as financial_status, lower(fulfillment_status) as fulfillment_status,
       coalesce(cast(total_price as double), 0) as total_price, coalesce(cast(subtotal_price as double), 0) as subtotal_price,
       coalesce(cast(total_discounts as double), 0) as total_discounts, coalesce(cast(total_tax as double), 0) as total_tax,
       currency, coalesce(line_items_count, 0) as line_items_count, coalesce(source_name, 'unknown') as source_name,
       referring_site, lower(shipping_address_country) as shipping_country, lower(shipping_address_city) as shipping_city,
       cast(created_at as timestamptz) as order_created_at, cast(updated_at as timestamptz) as order_updated_at,
       cast(processed_at as timestamptz) as order_processed_at, _ingested_at
from oc where lower(financial_status) in ('paid', 'partially_paid', 'refunded', 'partially_refunded'))
select * from so
