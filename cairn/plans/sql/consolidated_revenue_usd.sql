-- consolidated_revenue_usd: DuckDB reference over the raw tables registered as views.
with rates as (select * from {fx_daily_rates} where exchange_rate > 0 and isfinite(exchange_rate)),
twice as (select charge_id from {order_charge_reconciliation} where is_best and charge_source = 'card_charges'),
cur as (select 'ecommerce' as line, order_id as id, upper(currency) as currency from {orders_current}
        union all select 'card', charge_id, upper(currency) from {charges_current}),
l as (select f.*, c.currency, f.business_line <> 'ecommerce' and f.transaction_id in (from twice) as repeated
      from {fct_revenue_by_channel} f join cur c on c.id = f.transaction_id and (c.line = 'ecommerce') = (f.business_line = 'ecommerce')),
d as (select *, case when currency = 'USD' then 1.0 when currency in ('ZAR', 'GBP', 'EUR', 'AUD') then coalesce(
        (select arg_max(exchange_rate, rate_date) from rates where target_currency = currency and rate_date <= cast(transaction_at as date)),
        (select arg_min(exchange_rate, rate_date) from rates where target_currency = currency and rate_date > cast(transaction_at as date))) end as rate from l)
select revenue_month, business_line, count(*) filter (not repeated and rate is not null) as transactions, count(*) filter (repeated) as double_counted,
       count(*) filter (not repeated and rate is null) as unconverted, coalesce(sum(net_revenue / rate) filter (not repeated), 0) as revenue_usd
from d group by 1, 2
