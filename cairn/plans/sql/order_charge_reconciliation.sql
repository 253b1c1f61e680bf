-- order_charge_reconciliation: DuckDB reference over the raw tables registered as views.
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
from oc where lower(financial_status) in ('paid', 'partially_paid', 'refunded', 'partially_refunded')),
ch as (select 'card_charges' as charge_source, charge_id, customer_id, amount, currency, status, created, _ingested_at from card_charges
       union all select 'checkout_charges', charge_id, customer_id, amount, currency, status, created, _ingested_at from checkout_charges),
cc as (select * from ch qualify row_number() over (partition by charge_source, charge_id order by _ingested_at desc) = 1),
m as (select order_id, charge_source, charge_id, total_price as amount,
             (epoch_us(cast(cc.created || '+00:00' as timestamptz)) - epoch_us(order_created_at)) / 1e6 as seconds_apart
      from so join card_customers p on p.shop_customer_id = so.customer_id join cc on cc.customer_id = p.customer_id
      where financial_status = 'paid' and total_price > 0 and lower(cc.status) = 'succeeded' and lower(cc.currency) = lower(so.currency)
        and cast(round(total_price * 100) as bigint) = cc.amount)
select *, row_number() over (partition by order_id order by abs(seconds_apart), charge_source, charge_id) = 1
      and row_number() over (partition by charge_source, charge_id order by abs(seconds_apart), order_id) = 1 as is_best
from m where abs(seconds_apart) <= 86400
