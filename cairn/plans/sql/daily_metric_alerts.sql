-- daily_metric_alerts: DuckDB reference over the raw tables registered as views.
with m as (
  select 'active_users' as metric, cast(day as date) as day, cast(active_users as double) as value from {daily_active_users}
  union all select 'card_taps', cast(day as date), taps from {card_tap_daily}
  union all select 'revenue_' || business_line, cast(transaction_at as date), cast(coalesce(sum(cast(net_revenue as decimal(18, 2))), 0) as double) from {fct_revenue_by_channel} group by 1, 2
  union all select 'total_market_cap_usd', cast(run_day as date), close_total_market_cap_usd from {market_dominance_daily}
  union all select 'usd_to_' || lower(target_currency), rate_date, exchange_rate from {fx_daily_rates} where target_currency in ('ZAR', 'GBP', 'EUR', 'AUD')
  union all select 'fear_greed_value', cast(sentiment_date as date), fear_greed_value from {sentiment_daily_series}),
f as (select *, row_number() over (partition by metric order by day) as n, lag(day) over (partition by metric order by day) as previous
      from m where day is not null and isfinite(value)),
e as (select a.metric, a.n, median(b.value) as expected from f a join f b on b.metric = a.metric and b.n between a.n - 28 and a.n - 1 group by 1, 2 having count(*) >= 7),
t as (select e.metric, e.n, any_value(expected) as expected, median(abs(b.value - expected)) as typical from e join f b on b.metric = e.metric and b.n between e.n - 28 and e.n - 1 group by 1, 2)
select f.metric, f.day, f.value, expected, typical as typical_deviation, coalesce(abs(f.value - expected) > 5 * typical, false) as is_alert,
       date_diff('day', previous, f.day) as days_since_previous
from f left join t using (metric, n)
