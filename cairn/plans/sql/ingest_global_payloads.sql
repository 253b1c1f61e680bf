-- ingest_global_payloads: DuckDB reference over the raw tables registered as views.
with acc as (select *, payload::json as pj from feed_payloads where feed = 'global' and status_code = 200 and json_valid(payload)),
ok as (select * from acc where json_type(pj) = 'OBJECT' and coalesce(json_type(pj, '$.data.active_cryptocurrencies') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.total_market_cap.usd') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.total_volume.usd') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.market_cap_percentage.btc') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.market_cap_percentage.eth') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false) and coalesce(json_type(pj, '$.data.market_cap_change_percentage_24h_usd') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)),
c as (select * from ok qualify row_number() over (partition by run_at order by payload_id) = 1)
select cast(json_extract(pj, '$.data.active_cryptocurrencies') as bigint) as active_cryptocurrencies, cast(json_extract(pj, '$.data.total_market_cap.usd') as double) as total_market_cap_usd, cast(json_extract(pj, '$.data.total_volume.usd') as double) as total_volume_usd, cast(json_extract(pj, '$.data.market_cap_percentage.btc') as double) as market_cap_percentage_btc, cast(json_extract(pj, '$.data.market_cap_percentage.eth') as double) as market_cap_percentage_eth, cast(json_extract(pj, '$.data.market_cap_change_percentage_24h_usd') as double) as market_cap_change_percentage_24h, run_at as ingested_at from c
