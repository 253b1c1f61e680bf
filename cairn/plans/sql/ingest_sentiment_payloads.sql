-- ingest_sentiment_payloads: DuckDB reference over the raw tables registered as views.
with acc as (select *, payload::json as pj from feed_payloads where feed = 'sentiment' and status_code = 200 and json_valid(payload)),
ok as (select * from acc where json_type(pj) = 'OBJECT' and json_type(pj, '$.data') = 'ARRAY'),
c as (select * from ok qualify row_number() over (partition by run_at order by payload_id) = 1),
el as (select run_at, unnest(json_extract(pj, '$.data[*]')) as e from c)
select case when json_type(e, '$.value') = 'VARCHAR' or json_type(e, '$.value') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(e, '$.value') end as value, case when json_type(e, '$.value_classification') = 'VARCHAR' or json_type(e, '$.value_classification') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(e, '$.value_classification') end as value_classification, case when json_type(e, '$.timestamp') = 'VARCHAR' or json_type(e, '$.timestamp') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(e, '$.timestamp') end as timestamp, case when json_type(e, '$.time_until_update') = 'VARCHAR' or json_type(e, '$.time_until_update') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') then json_extract_string(e, '$.time_until_update') end as time_until_update, run_at as ingested_at from el
