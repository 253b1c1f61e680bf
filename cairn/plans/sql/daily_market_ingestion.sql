-- daily_market_ingestion: DuckDB reference over the raw tables registered as views.
with runs as (select distinct run_at from feed_payloads),
feeds as (select * from (values (0, 'markets'), (1, 'sentiment'), (2, 'fx'), (3, 'global')) v(step, feed)),
grid as (select runs.run_at, feeds.step, feeds.feed from runs, feeds),
acc as (
  select run_at, 'markets' as feed from (with acc as (select *, payload::json as pj from feed_payloads where feed = 'markets' and status_code = 200 and json_valid(payload)),
ok as (select * from acc where json_type(pj) = 'ARRAY'),
c as (select * from ok qualify row_number() over (partition by run_at order by payload_id) = 1) select distinct run_at from c)
  union all
  select run_at, 'sentiment' as feed from (with acc as (select *, payload::json as pj from feed_payloads where feed = 'sentiment' and status_code = 200 and json_valid(payload)),
ok as (select * from acc where json_type(pj) = 'OBJECT' and json_type(pj, '$.data') = 'ARRAY'),
c as (select * from ok qualify row_number() over (partition by run_at order by payload_id) = 1) select distinct run_at from c)
  union all
  select run_at, 'fx' as feed from (with acc as (select *, payload::json as pj from feed_payloads where feed = 'fx' and status_code = 200 and json_valid(payload)),
ok as (select * from acc where json_type(pj) = 'OBJECT' and json_type(pj, '$.date') = 'VARCHAR' and json_type(pj, '$.rates') = 'OBJECT'),
c as (select * from ok qualify row_number() over (partition by run_at order by payload_id) = 1) select distinct run_at from c)
  union all
  select run_at, 'global' as feed from (with acc as (select *, payload::json as pj from feed_payloads where feed = 'global' and status_code = 200 and json_valid(payload)),
ok as (select * from acc where json_type(pj) = 'OBJECT' and coalesce(json_type(pj, '$.data.active_cryptocurrencies') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.total_market_cap.usd') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.total_volume.usd') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.market_cap_percentage.btc') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.market_cap_percentage.eth') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.market_cap_change_percentage_24h_usd') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)),
c as (select * from ok qualify row_number() over (partition by run_at order by payload_id) = 1) select distinct run_at from c)),
rw as (
  select ingested_at as run_at, 'markets' as feed, count(*) as n from (with acc as (select *, payload::json as pj from feed_payloads where feed = 'markets' and status_code = 200 and json_valid(payload)),
ok as (select * from acc where json_type(pj) = 'ARRAY'),
c as (select * from ok qualify row_number() over (partition by run_at order by payload_id) = 1),
el as (select run_at, unnest(json_extract(pj, '$[*]')) as e from c)
select case when json_type(e, '$.id') = 'VARCHAR' then json_extract_string(e, '$.id') end as id,
       case when json_type(e, '$.symbol') = 'VARCHAR' then json_extract_string(e, '$.symbol') end as symbol,
       case when json_type(e, '$.name') = 'VARCHAR' then json_extract_string(e, '$.name') end as name,
       case when json_type(e, '$.current_price') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.current_price') as double) end as current_price,
       case when json_type(e, '$.market_cap') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.market_cap') as double) end as market_cap,
       case when json_type(e, '$.market_cap_rank') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.market_cap_rank') as bigint) end as market_cap_rank,
       case when json_type(e, '$.total_volume') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.total_volume') as double) end as total_volume,
       case when json_type(e, '$.high_24h') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.high_24h') as double) end as high_24h,
       case when json_type(e, '$.low_24h') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.low_24h') as double) end as low_24h,
       case when json_type(e, '$.price_change_24h') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.price_change_24h') as double) end as price_change_24h,
       case when json_type(e, '$.price_change_percentage_24h') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.price_change_percentage_24h') as double) end as price_change_percentage_24h,
       case when json_type(e, '$.market_cap_change_24h') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.market_cap_change_24h') as double) end as market_cap_change_24h,
       case when json_type(e, '$.market_cap_change_percentage_24h') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.market_cap_change_percentage_24h') as double) end as market_cap_change_percentage_24h,
       case when json_type(e, '$.circulating_supply') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.circulating_supply') as double) end as circulating_supply,
       case when json_type(e, '$.total_supply') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.total_supply') as double) end as total_supply,
       case when json_type(e, '$.max_supply') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.max_supply') as double) end as max_supply,
       case when json_type(e, '$.ath') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.ath') as double) end as ath,
       case when json_type(e, '$.atl') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(e, '$.atl') as double) end as atl,
       case when json_type(e, '$.last_updated') = 'VARCHAR' then json_extract_string(e, '$.last_updated') end as last_updated, run_at as ingested_at from el) group by 1
  union all
  select ingested_at as run_at, 'sentiment' as feed, count(*) as n from (with acc as (select *, payload::json as pj from feed_payloads where feed = 'sentiment' and status_code = 200 and json_valid(payload)),
ok as (select * from acc where json_type(pj) = 'OBJECT' and json_type(pj, '$.data') = 'ARRAY'),
c as (select * from ok qualify row_number() over (partition by run_at order by payload_id) = 1),
el as (select run_at, unnest(json_extract(pj, '$.data[*]')) as e from c)
select case when json_type(e, '$.value') = 'VARCHAR' or json_type(e, '$.value') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(e, '$.value') end as value, case when json_type(e, '$.value_classification') = 'VARCHAR' or json_type(e, '$.value_classification') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(e, '$.value_classification') end as value_classification, case when json_type(e, '$.timestamp') = 'VARCHAR' or json_type(e, '$.timestamp') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(e, '$.timestamp') end as timestamp, case when json_type(e, '$.time_until_update') = 'VARCHAR' or json_type(e, '$.time_until_update') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(e, '$.time_until_update') end as time_until_update, run_at as ingested_at from el) group by 1
  union all
  select ingested_at as run_at, 'fx' as feed, count(*) as n from (with acc as (select *, payload::json as pj from feed_payloads where feed = 'fx' and status_code = 200 and json_valid(payload)),
ok as (select * from acc where json_type(pj) = 'OBJECT' and json_type(pj, '$.date') = 'VARCHAR' and json_type(pj, '$.rates') = 'OBJECT'),
c as (select * from ok qualify row_number() over (partition by run_at order by payload_id) = 1)
select 'USD' as base_currency, cur as target_currency,
       case when json_type(pj, '$.rates.' || cur) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(pj, '$.rates.' || cur) as double) end as rate,
       json_extract_string(pj, '$.date') as date, run_at as ingested_at
from c, (values ('ZAR'), ('GBP'), ('EUR'), ('AUD')) v(cur)) group by 1
  union all
  select ingested_at as run_at, 'global' as feed, count(*) as n from (with acc as (select *, payload::json as pj from feed_payloads where feed = 'global' and status_code = 200 and json_valid(payload)),
ok as (select * from acc where json_type(pj) = 'OBJECT' and coalesce(json_type(pj, '$.data.active_cryptocurrencies') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.total_market_cap.usd') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.total_volume.usd') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.market_cap_percentage.btc') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.market_cap_percentage.eth') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.market_cap_change_percentage_24h_usd') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)),
c as (select * from ok qualify row_number() over (partition by run_at order by payload_id) = 1)
select cast(json_extract(pj, '$.data.active_cryptocurrencies') as bigint) as active_cryptocurrencies, cast(json_extract(pj, '$.data.total_market_cap.usd') as double) as total_market_cap_usd, cast(json_extract(pj, '$.data.total_volume.usd') as double) as total_volume_usd, cast(json_extract(pj, '$.data.market_cap_percentage.btc') as double) as market_cap_percentage_btc, cast(json_extract(pj, '$.data.market_cap_percentage.eth') as double) as market_cap_percentage_eth, cast(json_extract(pj, '$.data.market_cap_change_percentage_24h_usd') as double) as market_cap_change_percentage_24h, run_at as ingested_at from c) group by 1),
m as (select g.run_at, g.step, g.feed, a.run_at is not null as ok, coalesce(r.n, 0) as n
      from grid g left join acc a on a.run_at = g.run_at and a.feed = g.feed
      left join rw r on r.run_at = g.run_at and r.feed = g.feed),
s as (select *, min(case when not ok then step end) over (partition by run_at) as gap from m)
select run_at, feed, step < coalesce(gap, 4) as loaded,
       cast(case when step < coalesce(gap, 4) then n else 0 end as bigint) as rows_loaded
from s
