-- ingest_market_payloads: DuckDB reference over the raw tables registered as views.
with acc as (select *, payload::json as pj from feed_payloads where feed = 'markets' and status_code = 200 and json_valid(payload)),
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
       case when json_type(e, '$.last_updated') = 'VARCHAR' then json_extract_string(e, '$.last_updated') end as last_updated, run_at as ingested_at from el
