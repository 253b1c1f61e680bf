-- top_movers_by_run: DuckDB reference over the raw tables registered as views.
with a as (select distinct ingested_at, id, price_change_percentage_24h as p from asset_quotes
           where price_change_percentage_24h is not null and not (isnan(price_change_percentage_24h) or cast(price_change_percentage_24h as varchar) in ('nan', '-nan'))),
g as (select *, row_number() over (partition by ingested_at order by p desc, id) as position from a),
l as (select *, row_number() over (partition by ingested_at order by p asc, id) as position from a)
select ingested_at, 'gainer' as direction, position, id as coin_id, p as price_change_pct_24h from g where position <= 5
union all
select ingested_at, 'loser' as direction, position, id as coin_id, p as price_change_pct_24h from l where position <= 5
