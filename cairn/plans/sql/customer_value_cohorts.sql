-- customer_value_cohorts: DuckDB reference over the raw tables registered as views.
with l as (select customer_id, revenue_month, cast(net_revenue as decimal(18, 2)) as net from {fct_revenue_by_channel}
           where customer_id is not null and transaction_at is not null),
first as (select customer_id, min(revenue_month) as cohort_month from l group by 1),
sizes as (select cohort_month, count(*) as cohort_customers from first group by 1),
grid as (select *, unnest(range(date_diff('month', cohort_month, (select max(revenue_month) from l)) + 1)) as months_since_first from sizes),
cells as (select cohort_month, date_diff('month', cohort_month, revenue_month) as months_since_first, count(distinct customer_id) as active, sum(net) as net
          from l join first using (customer_id) group by 1, 2),
f as (select g.*, coalesce(active, 0) as active_customers, coalesce(net, 0) as revenue from grid g left join cells using (cohort_month, months_since_first)),
t as (select *, cast(sum(revenue) over (partition by cohort_month order by months_since_first) as double) as cumulative_revenue from f)
select cohort_month, months_since_first, cohort_customers, active_customers, cast(revenue as double) as revenue, cumulative_revenue,
       cumulative_revenue / cohort_customers as revenue_per_customer from t
