-- refund_summary_monthly: DuckDB reference over the raw tables registered as views.
with cc as (select * exclude (rn) from (select *, row_number() over (partition by charge_id order by _ingested_at desc) as rn
       from card_charges) where rn = 1),
sc as (select charge_id, payment_intent_id, customer_id, amount / 100.0 as amount_usd, amount_refunded / 100.0 as amount_refunded_usd,
       (amount - amount_refunded) / 100.0 as net_amount_usd, currency, lower(status) as charge_status,
       lower(payment_method_type) as payment_method_type, card_brand, card_last4, subscription_id is not null as is_subscription,
       subscription_id, invoice_id, failure_code, failure_message, cast(created || '+00:00' as timestamptz) as charge_created_at, _ingested_at
from cc where lower(status) in ('succeeded', 'refunded', 'partially_refunded')),
s as (select *, date_trunc('month', charge_created_at) as month from sc)
select month, count(*) as charges, count(*) filter (where amount_refunded_usd > 0) as refunded_charges,
       sum(amount_usd) as amount_usd, sum(amount_refunded_usd) as refunded_usd,
       case when sum(amount_usd) <> 0 then round(100.0 * sum(amount_refunded_usd) / sum(amount_usd), 2) end as refund_rate_pct
from s group by 1
