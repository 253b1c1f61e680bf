-- market_index_by_run: DuckDB reference over the raw tables registered as views.
with recursive r as (select ingested_at, row_number() over (order by ingested_at) as n from (select distinct ingested_at from asset_quotes)),
a as (select distinct id, n, market_cap_rank, market_cap, current_price from asset_quotes join r using (ingested_at)),
g as (select b.n, count(*) as members, sum(a.market_cap * b.current_price / a.current_price) / sum(a.market_cap) as growth
      from a join a b on b.id = a.id and b.n = a.n + 1
      where a.market_cap_rank <= 10 and isfinite(a.market_cap) and a.market_cap > 0 and isfinite(a.current_price) and a.current_price > 0
        and isfinite(b.current_price) and b.current_price > 0 group by b.n),
f as (select ingested_at, n, coalesce(members, 0) as members, coalesce(growth, 1.0) as growth_factor from r left join g using (n)),
l as (select *, 100.0::double as index_level from f where n = 1
      union all select f.*, l.index_level * f.growth_factor from l join f on f.n = l.n + 1)
select ingested_at, members, growth_factor, index_level from l
