-- subscription_mrr_monthly: DuckDB reference over the raw tables registered as views.
with cc as (select * exclude (rn) from (select *, row_number() over (partition by charge_id order by _ingested_at desc) as rn
       from card_charges) where rn = 1),
sc as (select charge_id, payment_intent_id, customer_id, amount / 100.0 as amount_usd, amount_refunded / 100.0 as amount_refunded_usd,
       (amount - amount_refunded) / 100.0 as net_amount_usd, currency, lower(status) as charge_status,
       lower(payment_method_type) as payment_method_type, card_brand, card_last4, subscription_id is not null as is_subscription,
       subscription_id, invoice_id, failure_code, failure_message, cast(created || '+00:00' as timestamptz) as charge_created_at, _ingested_at
from cc where lower(status) in ('succeeded', 'refunded', 'partially_refunded')),
s as (select *, date_trunc('month', charge_created_at) as month from sc where charge_status = 'succeeded' and is_subscription),
sm as (select distinct subscription_id, month from s),
fm as (select subscription_id, min(month) as first_month from sm group by 1),
months as (select month, sum(net_amount_usd) as mrr_usd, count(distinct subscription_id) as active_subscriptions from s group by 1)
select m.month, m.mrr_usd, m.active_subscriptions,
       (select count(*) from fm where fm.first_month = m.month) as new_subscriptions,
       (select count(*) from sm p where p.month = m.month - interval 1 month
          and not exists (select 1 from sm c where c.subscription_id = p.subscription_id and c.month = m.month)) as churned_subscriptions
from months m
