"""Market family: staged feeds, the three marts, their per-run history and market reports.

Raw market feeds are small per run (about a hundred assets, four rates, one snapshot), but
runs accumulate; every history model therefore groups or joins by run instead of pairing
whole tables, and context rows are attached only through size-checked broadcasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.bands import performance_category, risk_signal, sentiment_zone
from cairn.functions.money import convert_currency
from cairn.functions.time import epoch_to_date, instant, month_first_day, utc_date
from cairn.operators.cleaning import filter_equals
from cairn.operators.context import attach_context
from cairn.operators.dedup import distinct_rows, top_row_per_key
from cairn.operators.topk import top_k_per_group

# Currencies the rate feed requests, in report order.
REQUESTED_CURRENCIES = ["ZAR", "GBP", "EUR", "AUD"]
HOME_CURRENCY = "ZAR"


def run_date(as_of: dt.date | str | None) -> Column:
    """The run date stamped on staged rows: the given date, else today's UTC date."""
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


# ---- staging ---------------------------------------------------------------------------------

STG_MARKETS_RENAMES = [
    ("id", "coin_id"), ("symbol", "coin_symbol"), ("name", "coin_name"),
    ("current_price", "current_price_usd"), ("market_cap", "market_cap_usd"),
    ("market_cap_rank", "market_cap_rank"), ("total_volume", "total_volume_usd"),
    ("high_24h", "high_24h_usd"), ("low_24h", "low_24h_usd"),
    ("price_change_24h", "price_change_24h_usd"), ("price_change_percentage_24h", "price_change_pct_24h"),
    ("market_cap_change_24h", "market_cap_change_24h_usd"),
    ("market_cap_change_percentage_24h", "market_cap_change_pct_24h"),
    ("circulating_supply", "circulating_supply"), ("total_supply", "total_supply"),
    ("max_supply", "max_supply"), ("ath", "all_time_high_usd"), ("atl", "all_time_low_usd"),
    ("last_updated", "last_updated"), ("ingested_at", "ingested_at"),
]


def project_rename(df: DataFrame, mapping: list[tuple[str, str]]) -> DataFrame:
    """Select and rename columns, dropping the rest."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def stg_markets(raw: DataFrame, as_of=None) -> DataFrame:
    """Staged market listing: renamed fields and the run date; values untouched."""
    return project_rename(raw, STG_MARKETS_RENAMES).withColumn("ingestion_date", run_date(as_of))


def stg_fx_rates(raw: DataFrame) -> DataFrame:
    """Typed rates: rate as double, the provider's date text as a date (strict)."""
    return raw.select(
        "base_currency", "target_currency",
        F.col("rate").cast("double").alias("exchange_rate"),
        F.col("date").cast("date").alias("rate_date"),
        "ingested_at",
    )


def stg_sentiment(raw: DataFrame) -> DataFrame:
    """Typed sentiment index: integer score and epoch, and the UTC date of the epoch."""
    return raw.select(
        F.col("value").cast("long").alias("fear_greed_value"),
        F.col("value_classification").alias("sentiment_label"),
        F.col("timestamp").cast("long").alias("unix_timestamp"),
        epoch_to_date("timestamp").alias("sentiment_date"),
        "ingested_at",
    )


def stg_global_market(raw: DataFrame, as_of=None) -> DataFrame:
    """Typed market-wide snapshot with the run date."""
    return raw.select(
        F.col("active_cryptocurrencies").cast("long"),
        F.col("total_market_cap_usd").cast("double"),
        F.col("total_volume_usd").cast("double"),
        F.col("market_cap_percentage_btc").cast("double").alias("btc_dominance_pct"),
        F.col("market_cap_percentage_eth").cast("double").alias("eth_dominance_pct"),
        F.col("market_cap_change_percentage_24h").cast("double").alias("market_cap_change_pct_24h"),
        "ingested_at",
        run_date(as_of).alias("ingestion_date"),
    )


# ---- marts over the current snapshot ---------------------------------------------------------

PERFORMANCE_COLUMNS = [
    "coin_id", "coin_symbol", "coin_name", "market_cap_rank", "current_price_usd", "high_24h_usd",
    "low_24h_usd", "market_cap_usd", "total_volume_usd", "current_price_zar", "market_cap_zar",
    "price_change_pct_24h", "market_cap_change_pct_24h", "performance_category",
    "circulating_supply", "total_supply", "max_supply", "all_time_high_usd", "all_time_low_usd",
    "ingestion_date",
]


def _performance_columns(rate: Column) -> list[Column]:
    return [
        convert_currency("current_price_usd", rate).alias("current_price_zar"),
        convert_currency("market_cap_usd", rate).alias("market_cap_zar"),
        performance_category("price_change_pct_24h").alias("performance_category"),
    ]


def attach_rate(df: DataFrame, rates: DataFrame, currency: str = HOME_CURRENCY, as_column: str = "__rate") -> DataFrame:
    """Pair every row with every rate row of one target currency (normally exactly one)."""
    chosen = filter_equals(rates, {"target_currency": currency}).select(F.col("exchange_rate").alias(as_column))
    return attach_context(df, chosen)


def mart_asset_performance(markets: DataFrame, rates: DataFrame, as_of=None) -> DataFrame:
    """Every staged asset row priced in rand with every rand rate row of the rates given
    (normally one), and banded by its daily price change."""
    paired = attach_rate(markets, rates)
    return paired.select(
        *[c for c in markets.columns if c != "ingestion_date"], *_performance_columns(F.col("__rate")),
        run_date(as_of).alias("ingestion_date"),
    ).select(*PERFORMANCE_COLUMNS)


def mart_market_sentiment(sentiment: DataFrame, global_market: DataFrame, as_of=None) -> DataFrame:
    """Each staged sentiment day with its zone, the market context rows and a risk signal."""
    ctx = global_market.select(
        "total_market_cap_usd", "total_volume_usd", "btc_dominance_pct", "eth_dominance_pct",
        "market_cap_change_pct_24h",
    )
    paired = attach_context(sentiment, ctx)
    return paired.select(
        "fear_greed_value", "sentiment_label",
        sentiment_zone("fear_greed_value").alias("sentiment_zone"),
        "sentiment_date", "total_market_cap_usd", "total_volume_usd", "btc_dominance_pct",
        "eth_dominance_pct", "market_cap_change_pct_24h",
        risk_signal("fear_greed_value", "market_cap_change_pct_24h").alias("market_risk_signal"),
        run_date(as_of).alias("ingestion_date"),
    )


def pivot_rates(rates: DataFrame, currencies=REQUESTED_CURRENCIES, by: list[str] | None = None) -> DataFrame:
    """Long rates to one wide row (per ``by`` group): the greatest rate per requested currency
    and the greatest rate date. With no grouping there is always exactly one row."""
    aggs = [
        F.max(F.when(F.col("target_currency") == cur, F.col("exchange_rate"))).alias(f"usd_to_{cur.lower()}")
        for cur in currencies
    ] + [F.max("rate_date").alias("rate_date")]
    return rates.groupBy(*by).agg(*aggs) if by else rates.agg(*aggs)


MULTI_CURRENCY_COLUMNS = [
    "market_cap_rank", "coin_symbol", "coin_name", "current_price_usd", "price_change_pct_24h",
    "price_zar", "price_gbp", "price_eur", "price_aud", "btc_dominance_pct", "total_market_cap_usd",
    "market_cap_change_pct_24h", "usd_to_zar", "usd_to_gbp", "usd_to_eur", "usd_to_aud", "rate_date",
    "ingestion_date",
]


def _price_columns(currencies=REQUESTED_CURRENCIES) -> list[Column]:
    return [
        convert_currency("current_price_usd", f"usd_to_{c.lower()}").alias(f"price_{c.lower()}")
        for c in currencies
    ]


def top_n_by_rank(df: DataFrame, n: int = 10, rank: str = "market_cap_rank") -> DataFrame:
    """Rows ranked n or better: ties and repeats stay, NULL ranks drop."""
    return df.where(F.col(rank) <= n)


def mart_multi_currency_prices(performance: DataFrame, rates: DataFrame, global_market: DataFrame,
                               as_of=None, n: int = 10) -> DataFrame:
    """The top-n assets of the performance mart priced in the four requested currencies,
    beside the pivoted current rates and the market context."""
    top = top_n_by_rank(performance, n).select(
        "market_cap_rank", "coin_symbol", "coin_name", "current_price_usd", "price_change_pct_24h"
    )
    ctx = global_market.select("btc_dominance_pct", "total_market_cap_usd", "market_cap_change_pct_24h")
    paired = attach_context(top, pivot_rates(rates), ctx)
    return paired.select(
        "*", *_price_columns(), run_date(as_of).alias("ingestion_date")
    ).select(*MULTI_CURRENCY_COLUMNS)


def rate_scorecard(prices: DataFrame, by: str = "ingested_at", rate: str = "usd_to_zar") -> DataFrame:
    """Average a rate that repeats on every row of a group (a sum would multiply it), as an
    exact decimal mean, plus the group's row count."""
    return prices.groupBy(by).agg(
        F.avg(F.col(rate).cast("decimal(18,8)")).cast("double").alias(f"{rate}_avg"),
        F.count(F.lit(1)).alias("rows"),
    )


# ---- history: every stored run ---------------------------------------------------------------

def asset_performance_by_run(asset_quotes: DataFrame, fx_quotes: DataFrame, as_of=None) -> DataFrame:
    """Performance of every run's assets, each run priced with its own rand rate."""
    assets = stg_markets(distinct_rows(asset_quotes), as_of)
    rand = (
        stg_fx_rates(distinct_rows(fx_quotes))
        .where(F.col("target_currency") == HOME_CURRENCY)
        .select("ingested_at", F.col("exchange_rate").alias("__rate"))
    )
    # Equi-join on the run: adaptive execution broadcasts the rate side when it is small.
    joined = assets.join(rand, "ingested_at")
    return joined.select(
        "ingested_at", *[c for c in PERFORMANCE_COLUMNS if c not in ("current_price_zar", "market_cap_zar",
                                                                      "performance_category", "ingestion_date")],
        *_performance_columns(F.col("__rate")), "ingestion_date",
    ).select("ingested_at", *PERFORMANCE_COLUMNS)


def multi_currency_prices_by_run(asset_quotes: DataFrame, fx_quotes: DataFrame, global_snapshots: DataFrame,
                                 as_of=None, n: int = 10) -> DataFrame:
    """Top-n assets of every run priced with that run's rates and market snapshot."""
    perf = top_n_by_rank(asset_performance_by_run(asset_quotes, fx_quotes, as_of), n).select(
        "ingested_at", "coin_id", "market_cap_rank", "coin_symbol", "coin_name", "current_price_usd",
        "price_change_pct_24h", "ingestion_date",
    )
    pivot = pivot_rates(stg_fx_rates(distinct_rows(fx_quotes)), by=["ingested_at"])
    ctx = stg_global_market(distinct_rows(global_snapshots), as_of).select(
        "ingested_at", "btc_dominance_pct", "total_market_cap_usd", "market_cap_change_pct_24h"
    )
    joined = perf.join(pivot, "ingested_at").join(ctx, "ingested_at")
    return joined.select("*", *_price_columns()).select(
        "ingested_at", "coin_id", *[c for c in MULTI_CURRENCY_COLUMNS]
    )


def zar_rate_scorecard(asset_quotes: DataFrame, fx_quotes: DataFrame, global_snapshots: DataFrame,
                       as_of=None) -> DataFrame:
    return rate_scorecard(multi_currency_prices_by_run(asset_quotes, fx_quotes, global_snapshots, as_of))


def top_assets_by_market_cap(asset_quotes: DataFrame, k: int = 100) -> DataFrame:
    """The k largest assets by market cap in every run (ties by id)."""
    rows = distinct_rows(asset_quotes).where(F.col("market_cap").isNotNull())
    top = top_k_per_group(rows, ["ingested_at"], [F.col("market_cap").desc(), F.col("id").asc()], k)
    return top.select(
        "ingested_at", "position", F.col("id").alias("coin_id"),
        F.col("market_cap").alias("market_cap_usd"), F.col("current_price").alias("current_price_usd"),
    )


def top_movers_by_run(asset_quotes: DataFrame, k: int = 5) -> DataFrame:
    """The k biggest 24-hour gainers and losers of every run."""
    pct = F.col("price_change_percentage_24h")
    rows = (
        distinct_rows(asset_quotes.select("ingested_at", "id", "price_change_percentage_24h"))
        .where(pct.isNotNull() & ~F.isnan(pct))
    )
    gainers = top_k_per_group(rows, ["ingested_at"], [pct.desc(), F.col("id").asc()], k).withColumn(
        "direction", F.lit("gainer"))
    losers = top_k_per_group(rows, ["ingested_at"], [pct.asc(), F.col("id").asc()], k).withColumn(
        "direction", F.lit("loser"))
    return gainers.unionByName(losers).select(
        "ingested_at", "direction", "position", F.col("id").alias("coin_id"),
        pct.alias("price_change_pct_24h"),
    )


def asset_rank_changes(asset_quotes: DataFrame) -> DataFrame:
    """Rank movement of each asset since its previous ranked run, and top-ten entries."""
    rows = (
        distinct_rows(asset_quotes.select("id", "ingested_at", "market_cap_rank"))
        .where(F.col("market_cap_rank").isNotNull())
    )
    prev = F.lag("market_cap_rank").over(Window.partitionBy("id").orderBy("ingested_at"))
    out = rows.select(F.col("id").alias("coin_id"), "ingested_at", "market_cap_rank",
                      prev.alias("previous_rank"))
    return out.select(
        "coin_id", "ingested_at", "market_cap_rank", "previous_rank",
        (F.col("previous_rank") - F.col("market_cap_rank")).alias("rank_change"),
        ((F.col("market_cap_rank") <= 10) & (F.col("previous_rank").isNull() | (F.col("previous_rank") > 10)))
        .alias("entered_top_10"),
    )


def asset_daily_ohlc(asset_quotes: DataFrame) -> DataFrame:
    """Daily open/high/low/close per asset from the intraday run snapshots."""
    rows = distinct_rows(asset_quotes.select("id", "ingested_at", "current_price", "market_cap")).select(
        F.col("id").alias("coin_id"), "ingested_at", "current_price", "market_cap",
        instant("ingested_at").alias("__at"),
    )
    priced_at = F.when(F.col("current_price").isNotNull(), F.col("__at"))
    return rows.groupBy("coin_id", utc_date("__at").alias("run_day")).agg(
        F.min_by("current_price", priced_at).alias("open_usd"),
        F.max("current_price").alias("high_usd"),
        F.min("current_price").alias("low_usd"),
        F.max_by("current_price", priced_at).alias("close_usd"),
        F.avg("market_cap").alias("avg_market_cap_usd"),
        F.count_distinct("ingested_at").alias("runs"),
    )


def asset_daily_volatility(ohlc: DataFrame, window_days: int = 30) -> DataFrame:
    """Daily close-to-close return and its trailing sample standard deviation."""
    closes = ohlc.where(F.col("close_usd").isNotNull()).select(
        "coin_id", "run_day", "close_usd", F.unix_date("run_day").alias("__d")
    )
    by_day = Window.partitionBy("coin_id").orderBy("__d")
    prev_close = F.lag("close_usd").over(by_day)
    prev_day = F.lag("__d").over(by_day)
    returns = closes.withColumn(
        "daily_return",
        F.when(prev_day == F.col("__d") - 1, F.try_subtract(F.try_divide("close_usd", prev_close), F.lit(1.0))),
    )
    trailing = by_day.rangeBetween(-(window_days - 1), 0)
    return returns.select(
        "coin_id", "run_day", "close_usd", "daily_return",
        F.stddev_samp("daily_return").over(trailing).alias("volatility_30d"),
    )


def market_dominance_daily(global_snapshots: DataFrame) -> DataFrame:
    """Daily market-wide summary: dominance means, total cap range and the day's close."""
    rows = distinct_rows(global_snapshots).withColumn("run_day", utc_date(instant("ingested_at")))
    return rows.groupBy("run_day").agg(
        F.count_distinct("ingested_at").alias("runs"),
        F.avg("market_cap_percentage_btc").alias("avg_btc_dominance_pct"),
        F.avg("market_cap_percentage_eth").alias("avg_eth_dominance_pct"),
        F.min("total_market_cap_usd").alias("min_total_market_cap_usd"),
        F.max("total_market_cap_usd").alias("max_total_market_cap_usd"),
        F.max_by("total_market_cap_usd", "ingested_at").alias("close_total_market_cap_usd"),
    )


def fx_daily_rates(fx_quotes: DataFrame) -> DataFrame:
    """One settled rate per currency and rate date: the latest run's non-null rate."""
    rates = stg_fx_rates(fx_quotes).where(F.col("exchange_rate").isNotNull())
    return rates.groupBy("rate_date", "target_currency").agg(
        F.max_by("exchange_rate", "ingested_at").alias("exchange_rate"),
        F.count_distinct("ingested_at").alias("runs"),
    )


def usable_rate(rate: Column | str) -> Column:
    """A rate that money can be divided by, else NULL."""
    value = F.col(rate) if isinstance(rate, str) else rate
    return F.when((value > 0) & (value < float("inf")), value)


def fx_cross_rates(fx_quotes: DataFrame, fx_direct_quotes: DataFrame, currencies=REQUESTED_CURRENCIES) -> DataFrame:
    """Rates between the requested currencies by way of the dollar, beside the provider's direct ones.

    Every run has a row for each ordered pair; what rests on a missing or unusable rate is NULL.
    """
    quoted = F.struct(*[
        F.max(F.when((F.col("base_currency") == "USD") & (F.col("target_currency") == c), usable_rate("rate"))).alias(c) for c in currencies])
    pairs = F.array(*[
        F.struct(F.lit(base).alias("base_currency"), F.lit(target).alias("target_currency"),
                 (F.col(f"__quoted.{target}") / F.col(f"__quoted.{base}")).alias("implied_rate"))
        for base in currencies for target in currencies if base != target])
    implied = fx_quotes.groupBy("ingested_at").agg(quoted.alias("__quoted")).select("ingested_at", F.inline(pairs))
    key = ["ingested_at", "base_currency", "target_currency"]
    direct = fx_direct_quotes.groupBy(*key).agg(F.max(usable_rate("rate")).alias("direct_rate"))
    return implied.join(direct, key, "left").select(
        *key, "implied_rate", "direct_rate", (F.col("direct_rate") / F.col("implied_rate")).alias("direct_to_implied"))


def fx_market_cap_correlation(fx_quotes: DataFrame, global_snapshots: DataFrame) -> DataFrame:
    """Pearson correlation of daily rate moves with daily total-market-cap moves."""
    daily = fx_daily_rates(fx_quotes).select(
        "target_currency", F.unix_date("rate_date").alias("d"), F.col("exchange_rate").alias("r")
    )
    caps = market_dominance_daily(global_snapshots).select(
        F.unix_date("run_day").alias("d"), F.col("close_total_market_cap_usd").alias("cap")
    )
    prev_rate = daily.select("target_currency", (F.col("d") + 1).alias("d"), F.col("r").alias("r_prev"))
    prev_cap = caps.select((F.col("d") + 1).alias("d"), F.col("cap").alias("cap_prev"))
    moves = (
        daily.join(prev_rate, ["target_currency", "d"])
        .join(caps, "d")
        .join(prev_cap, "d")
        .where(F.col("r").isNotNull() & F.col("r_prev").isNotNull()
               & F.col("cap").isNotNull() & F.col("cap_prev").isNotNull())
        .select(
            "target_currency",
            (F.try_divide("r", "r_prev") - 1).alias("fx_change"),
            (F.try_divide("cap", "cap_prev") - 1).alias("cap_change"),
        )
    )
    stats = moves.groupBy("target_currency").agg(
        F.count(F.lit(1)).alias("days_used"),
        F.corr("fx_change", "cap_change").alias("__corr"),
        F.var_pop("fx_change").alias("__vx"),
        F.var_pop("cap_change").alias("__vy"),
    )
    currencies = daily.select("target_currency").distinct()
    out = currencies.join(stats, "target_currency", "left")
    usable = (F.col("days_used") >= 3) & (F.col("__vx") > 0) & (F.col("__vy") > 0) & ~F.isnan("__corr")
    return out.select(
        "target_currency",
        F.coalesce(F.col("days_used"), F.lit(0)).cast("long").alias("days_used"),
        F.when(usable, F.col("__corr")).alias("correlation"),
    )


# ---- sentiment history -----------------------------------------------------------------------

def sentiment_daily_series(sentiment_readings: DataFrame) -> DataFrame:
    """One settled reading per day (latest run wins) and how often the day was revised."""
    staged = stg_sentiment(sentiment_readings)
    latest = F.max_by(F.struct("fear_greed_value", "sentiment_label"), "ingested_at")
    return staged.groupBy("sentiment_date").agg(
        latest.alias("__latest"),
        F.count_distinct("ingested_at").alias("runs_reporting"),
        F.count_distinct("fear_greed_value").alias("distinct_values"),
    ).select(
        "sentiment_date", "__latest.fear_greed_value", "__latest.sentiment_label",
        "runs_reporting", "distinct_values",
    )


def sentiment_zone_monthly(series: DataFrame) -> DataFrame:
    """Days per month spent in each sentiment zone, and their share of the month's days."""
    zoned = series.select(
        month_first_day("sentiment_date").alias("month"),
        sentiment_zone("fear_greed_value").alias("sentiment_zone"),
    )
    counts = zoned.groupBy("month", "sentiment_zone").agg(F.count(F.lit(1)).alias("days"))
    month_days = F.sum("days").over(Window.partitionBy("month"))
    return counts.select(
        "month", "sentiment_zone", "days",
        F.round(F.col("days") * F.lit(100.0) / month_days, 2).alias("share_pct"),
    )


def market_sentiment_by_day(sentiment_readings: DataFrame, global_snapshots: DataFrame) -> DataFrame:
    """Each settled sentiment day beside the market snapshot of the latest run that day."""
    days = sentiment_daily_series(sentiment_readings)
    staged_global = stg_global_market(distinct_rows(global_snapshots)).withColumn(
        "__day", utc_date(instant("ingested_at")))
    context = top_row_per_key(staged_global, ["__day"], [F.col("ingested_at").desc()])
    joined = days.join(context, days["sentiment_date"] == context["__day"], "left")
    return joined.select(
        "sentiment_date", "fear_greed_value", "sentiment_label",
        sentiment_zone("fear_greed_value").alias("sentiment_zone"),
        F.col("ingested_at").alias("context_run"),
        "total_market_cap_usd", "total_volume_usd", "btc_dominance_pct", "eth_dominance_pct",
        "market_cap_change_pct_24h",
        risk_signal("fear_greed_value", "market_cap_change_pct_24h").alias("market_risk_signal"),
    )


# ---- run health ------------------------------------------------------------------------------

def _per_run_counts(df: DataFrame, rows_col: str, distinct_col: str | None = None) -> DataFrame:
    """Rows per run and whether any row of the run is exactly repeated (NULL equal to NULL):
    group identical rows first, then per run."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    aggs = [
        F.sum("__copies").cast("long").alias(rows_col),
        (F.max("__copies") > 1).alias("__repeated"),
    ]
    if distinct_col:
        aggs.append(F.count_distinct(distinct_col).alias("distinct_assets"))
    return copies.groupBy("ingested_at").agg(*aggs)


def run_completeness_report(asset_quotes: DataFrame, sentiment_readings: DataFrame, fx_quotes: DataFrame,
                            global_snapshots: DataFrame) -> DataFrame:
    """Per ingestion run, the rows each raw market table holds, completeness and repeats."""
    count_cols = ["asset_rows", "distinct_assets", "sentiment_rows", "fx_rows", "global_rows"]
    parts = [
        _per_run_counts(asset_quotes, "asset_rows", "id"),
        _per_run_counts(sentiment_readings, "sentiment_rows"),
        _per_run_counts(fx_quotes, "fx_rows"),
        _per_run_counts(global_snapshots, "global_rows"),
    ]
    unified = None
    for part in parts:
        filled = part.select(
            "ingested_at", "__repeated",
            *[(F.col(c) if c in part.columns else F.lit(0)).cast("long").alias(c) for c in count_cols],
        )
        unified = filled if unified is None else unified.unionByName(filled)
    per_run = unified.groupBy("ingested_at").agg(
        *[F.sum(c).cast("long").alias(c) for c in count_cols], F.max("__repeated").alias("repeated")
    )
    return per_run.select(
        "ingested_at", "asset_rows", "distinct_assets", "sentiment_rows", "fx_rows", "global_rows",
        ((F.col("asset_rows") > 0) & (F.col("sentiment_rows") > 0) & (F.col("fx_rows") > 0)
         & (F.col("global_rows") > 0)).alias("complete"),
        "repeated",
    )


def fx_missing_rates_report(asset_quotes: DataFrame, fx_quotes: DataFrame,
                            currencies=REQUESTED_CURRENCIES) -> DataFrame:
    """Runs and requested currencies whose rate is absent or only NULL."""
    runs = asset_quotes.select("ingested_at").unionByName(fx_quotes.select("ingested_at")).distinct()
    wanted = runs.select("ingested_at", F.explode(F.array(*[F.lit(c) for c in currencies])).alias("target_currency"))
    have = fx_quotes.groupBy("ingested_at", "target_currency").agg(
        F.max(F.col("rate").isNotNull()).alias("__has_rate")
    )
    joined = wanted.join(have, ["ingested_at", "target_currency"], "left")
    problem = F.when(F.col("__has_rate").isNull(), F.lit("absent")).when(~F.col("__has_rate"), F.lit("null_rate"))
    return joined.select("ingested_at", "target_currency", problem.alias("problem")).where(
        F.col("problem").isNotNull())


def fx_rate_staleness_report(fx_quotes: DataFrame) -> DataFrame:
    """Days the provider's rate date lags each rate run's own date."""
    per_run = fx_quotes.groupBy("ingested_at").agg(F.max(F.col("date").cast("date")).alias("rate_date"))
    run_day = utc_date(instant("ingested_at"))
    lag = F.datediff(run_day, F.col("rate_date")).cast("long")
    return per_run.select(
        "ingested_at", run_day.alias("run_date"), "rate_date", lag.alias("lag_days"), (lag > 0).alias("stale")
    )


# ---- added analyses --------------------------------------------------------------------------

def market_concentration_by_run(asset_quotes: DataFrame, top: int = 10) -> DataFrame:
    """How concentrated each run's listed market cap is: the share held by the ``top``
    largest assets and the Herfindahl index (sum of squared shares, 0..10,000)."""
    rows = distinct_rows(asset_quotes.select("ingested_at", "id", "market_cap")).where(
        F.col("market_cap").isNotNull() & ~F.isnan("market_cap"))
    ranked = top_k_per_group(rows, ["ingested_at"], [F.col("market_cap").desc(), F.col("id").asc()], top)
    top_caps = ranked.groupBy("ingested_at").agg(F.sum("market_cap").alias("__top"))
    totals = rows.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("assets"), F.sum("market_cap").alias("total_market_cap_usd"),
        F.sum(F.col("market_cap") * F.col("market_cap")).alias("__squares"))
    joined = totals.join(top_caps, "ingested_at")
    return joined.select(
        "ingested_at", "assets", "total_market_cap_usd",
        F.try_divide(F.col("__top") * 100.0, F.col("total_market_cap_usd")).alias(f"top{top}_share_pct"),
        F.try_divide(F.col("__squares") * 10000.0, F.col("total_market_cap_usd") * F.col("total_market_cap_usd")).alias("hhi"),
    )


def sentiment_next_day_move(sentiment_readings: DataFrame, global_snapshots: DataFrame) -> DataFrame:
    """Each settled sentiment day beside the day's closing total market cap and the move to
    the next day's close, to see whether fear or greed precedes market moves."""
    days = sentiment_daily_series(sentiment_readings)
    closes = market_dominance_daily(global_snapshots).select("run_day", "close_total_market_cap_usd")
    following = closes.select(F.date_sub("run_day", 1).alias("run_day"),
                              F.col("close_total_market_cap_usd").alias("__next"))
    joined = (days.join(closes, days["sentiment_date"] == closes["run_day"], "left").drop("run_day")
              .join(following, days["sentiment_date"] == following["run_day"], "left"))
    return joined.select(
        "sentiment_date", "fear_greed_value", sentiment_zone("fear_greed_value").alias("sentiment_zone"),
        "close_total_market_cap_usd",
        (F.try_divide(F.col("__next"), F.col("close_total_market_cap_usd")) * 100.0 - 100.0).alias("next_day_change_pct"),
    )


# ---- runs in sequence ------------------------------------------------------------------------

def _numbered_runs(asset_quotes: DataFrame) -> DataFrame:
    """One row for each run, with its number from 1 and the run after it. Windows over all runs stay
    small, as they see a run once and not its listings."""
    by_run = Window.orderBy("ingested_at")
    return asset_quotes.select("ingested_at").distinct().select(
        "ingested_at", F.row_number().over(by_run).cast("long").alias("run"), F.lead("ingested_at").over(by_run).alias("next_run"))


def asset_listing_churn(asset_quotes: DataFrame) -> DataFrame:
    """Every run in which an asset enters or leaves the listing, and for how many runs it was away.

    An entry looks back and an exit looks ahead, so both ends of an absence carry the same number.
    It is null for an asset not listed before, or not again."""
    listed = distinct_rows(asset_quotes.select("id", "ingested_at", "market_cap_rank")).join(_numbered_runs(asset_quotes), "ingested_at")
    by_run = Window.partitionBy("id").orderBy("run")
    since = F.col("run") - F.lag("run").over(by_run) - 1
    until = F.lead("run").over(by_run) - F.col("run") - 1
    seen = listed.withColumn("since", since).withColumn("until", until)

    def change(name: str, run: str, absent: str, possible: Column) -> Column:
        changed = possible & (F.col(absent).isNull() | (F.col(absent) > 0))
        return F.when(changed, F.struct(F.col(run).alias("ingested_at"), F.lit(name).alias("change"), F.col(absent).alias("runs_absent")))

    changes = F.array(change("entered", "ingested_at", "since", F.col("run") > 1), change("left", "next_run", "until", F.col("next_run").isNotNull()))
    return seen.select("id", "market_cap_rank", F.explode(F.array_compact(changes)).alias("c")).select(
        "c.ingested_at", F.col("id").alias("coin_id"), "c.change", "market_cap_rank", "c.runs_absent")


def market_index_by_run(asset_quotes: DataFrame, size: int = 10, start: float = 100.0) -> DataFrame:
    """A chained index of the ``size`` largest assets, weighted by market cap.

    Each run's growth is that of the assets ranked in the run before and priced in both, so assets
    that come and go don't move the index."""
    def usable(c: str) -> Column:
        return (F.col(c) > 0) & (F.col(c) < float("inf"))  # NaN is greater than infinity

    quotes = distinct_rows(asset_quotes.select("id", "ingested_at", "market_cap_rank", "market_cap", "current_price"))
    runs = _numbered_runs(asset_quotes)
    before = quotes.where((F.col("market_cap_rank") <= size) & usable("market_cap") & usable("current_price")).join(runs, "ingested_at").select(
        "id", F.col("next_run").alias("ingested_at"), F.col("market_cap").alias("weight"), F.col("current_price").alias("price_before"))
    growth = before.join(quotes.where(usable("current_price")).select("id", "ingested_at", "current_price"), ["id", "ingested_at"]).groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("members"),
        (F.sum(F.col("weight") * F.col("current_price") / F.col("price_before")) / F.sum("weight")).alias("growth_factor"))
    factor = F.coalesce("growth_factor", F.lit(1.0))
    level = start * F.exp(F.sum(F.log(factor)).over(Window.orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, 0)))
    return runs.join(growth, "ingested_at", "left").select(
        "ingested_at", F.coalesce("members", F.lit(0)).cast("long").alias("members"), factor.alias("growth_factor"), level.alias("index_level"))
