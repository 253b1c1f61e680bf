-- check_unique_transactions: DuckDB reference over the raw tables registered as views.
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
cc as (select * exclude (rn) from (select *, row_number() over (partition by charge_id order by _ingested_at desc) as rn
       from card_charges) where rn = 1),
sc as (select charge_id, payment_intent_id, customer_id, amount / 100.0 as amount_usd, amount_refunded / 100.0 as amount_refunded_usd,
       (amount - amount_refunded) / 100.0 as net_amount_usd, currency, lower(status) as charge_status,
       lower(payment_method_type) as payment_method_type, card_brand, card_last4, subscription_id is not null as is_subscription,
       subscription_id, invoice_id, failure_code, failure_message, cast(created || '+00:00' as timestamptz) as charge_created_at, _ingested_at
from cc where lower(status) in ('succeeded', 'refunded', 'partially_refunded')),
led as (
  select order_id as transaction_id, customer_id, 'ecommerce' as business_line, 'shopify' as revenue_source,
         total_price as gross_revenue, total_discounts as discounts, total_price - total_discounts as net_revenue,
         shipping_country as country, source_name as acquisition_channel, order_created_at as transaction_at
  from so where financial_status = 'paid'
  union all
  select charge_id, customer_id, case when is_subscription then 'saas' else 'digital' end,
         case when is_subscription then 'stripe_subscription' else 'stripe_onetime' end,
         net_amount_usd, amount_refunded_usd, net_amount_usd, null,
         case when is_subscription then 'subscription' else 'direct' end, charge_created_at
  from sc where charge_status = 'succeeded'),
ledger as (
  select date_trunc('month', transaction_at) as revenue_month, transaction_id, customer_id, business_line, revenue_source,
         gross_revenue, discounts, net_revenue, country, acquisition_channel, transaction_at,
         cast(sum(cast(net_revenue as decimal(18, 2))) over (partition by business_line order by transaction_at nulls first, transaction_id
              rows between unbounded preceding and current row) as double) as cumulative_revenue_by_line,
         cast(sum(cast(net_revenue as decimal(18, 2))) over (order by transaction_at nulls first, transaction_id
              rows between unbounded preceding and current row) as double) as cumulative_total_revenue
  from led)
select transaction_id, count(*) as occurrences from ledger where transaction_id is not null group by 1 having count(*) > 1
