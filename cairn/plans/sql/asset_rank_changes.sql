-- asset_rank_changes: DuckDB reference over the raw tables registered as views.
with a as (select distinct id, ingested_at, market_cap_rank from asset_quotes where market_cap_rank is not null),
p as (select a.*, (select b.market_cap_rank from a b where b.id = a.id and b.ingested_at < a.ingested_at
                   order by b.ingested_at desc limit 1) as previous_rank from a)
select id as coin_id, ingested_at, market_cap_rank, previous_rank, previous_rank - market_cap_rank as rank_change,
       market_cap_rank <= 10 and (previous_rank is null or previous_rank > 10) as entered_top_10
from p
