-- asset_listing_churn: DuckDB reference over the raw tables registered as views.
with r as (select ingested_at, row_number() over (order by ingested_at) as n from (select distinct ingested_at from asset_quotes)),
a as (select distinct id, n, market_cap_rank from asset_quotes join r using (ingested_at))
select ingested_at, a.id as coin_id, 'entered' as change, market_cap_rank,
       r.n - 1 - (select max(b.n) from a b where b.id = a.id and b.n < r.n) as runs_absent
from r join a on a.n = r.n where r.n > 1 and not exists (from a b where b.id = a.id and b.n = r.n - 1)
union all
select ingested_at, a.id, 'left', market_cap_rank, (select min(b.n) from a b where b.id = a.id and b.n > r.n) - r.n
from r join a on a.n = r.n - 1 where not exists (from a b where b.id = a.id and b.n = r.n)
