-- ingest_fx_payloads: DuckDB reference over the raw tables registered as views.
with acc as (select *, payload::json as pj from feed_payloads where feed = 'fx' and status_code = 200 and json_valid(payload)),
ok as (select * from acc where json_type(pj) = 'OBJECT' and json_type(pj, '$.date') = 'VARCHAR' and json_type(pj, '$.rates') = 'OBJECT'),
c as (select * from ok qualify row_number() over (partition by run_at order by payload_id) = 1)
select 'USD' as base_currency, cur as target_currency,
       case when json_type(pj, '$.rates.' || cur) in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then cast(json_extract(pj, '$.rates.' || cur) as double) end as rate,
       json_extract_string(pj, '$.date') as date, run_at as ingested_at
from c, (values ('ZAR'), ('GBP'), ('EUR'), ('AUD')) v(cur)
