-- run_completeness_report: DuckDB reference over the raw tables registered as views.
with runs as (select ingested_at from asset_quotes union select ingested_at from sentiment_readings
              union select ingested_at from fx_quotes union select ingested_at from global_snapshots),
a as (select ingested_at, count(*) as n, count(distinct id) as d from asset_quotes group by 1),
s as (select ingested_at, count(*) as n from sentiment_readings group by 1),
f as (select ingested_at, count(*) as n from fx_quotes group by 1),
g as (select ingested_at, count(*) as n from global_snapshots group by 1),
rep as (select ingested_at from (select *, count(*) c from asset_quotes group by all) where c > 1
        union select ingested_at from (select *, count(*) c from sentiment_readings group by all) where c > 1
        union select ingested_at from (select *, count(*) c from fx_quotes group by all) where c > 1
        union select ingested_at from (select *, count(*) c from global_snapshots group by all) where c > 1)
select runs.ingested_at, coalesce(a.n, 0) as asset_rows, coalesce(a.d, 0) as distinct_assets, coalesce(s.n, 0) as sentiment_rows,
       coalesce(f.n, 0) as fx_rows, coalesce(g.n, 0) as global_rows,
       coalesce(a.n, 0) > 0 and coalesce(s.n, 0) > 0 and coalesce(f.n, 0) > 0 and coalesce(g.n, 0) > 0 as complete,
       runs.ingested_at in (select ingested_at from rep) as repeated
from runs left join a using (ingested_at) left join s using (ingested_at) left join f using (ingested_at) left join g using (ingested_at)
