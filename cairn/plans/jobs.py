"""Jobs: each reads the raw tables under ``data_dir`` and returns one model or report.

Every job applies the session settings it relies on (UTC, ANSI casts, adaptive execution)
to the session it is given, reads only the raw tables it needs with their declared schemas,
and returns a lazy DataFrame, except the builds and loaders, which write their tables under
a fresh folder of the shared state root before returning their report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.dedup import latest_load
from cairn.plans import (
    alerts, builds, commerce, dollar_revenue, identity, ingestion, market, product, profile_sync, purchase_credit, reconciliation,
    return_scores, revenue_close,
)
from cairn.session import configure, new_run_folder
from cairn.sources.sinks import read_published, replace_table
from cairn.sources.tables import raw_table

MARKET_TABLES = ["asset_quotes", "fx_quotes", "sentiment_readings", "global_snapshots"]
COMMERCE_TABLES = ["track_events", "shop_orders", "card_charges"]


def _raw(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [raw_table(spark, data_dir, n) for n in names]


# ---- staging ---------------------------------------------------------------------------------

def stg_markets(spark, data_dir):
    (a,) = _raw(spark, data_dir, "asset_quotes")
    return market.stg_markets(a)


def stg_fx_rates(spark, data_dir):
    (fx,) = _raw(spark, data_dir, "fx_quotes")
    return market.stg_fx_rates(fx)


def stg_sentiment(spark, data_dir):
    (s,) = _raw(spark, data_dir, "sentiment_readings")
    return market.stg_sentiment(s)


def stg_global_market(spark, data_dir):
    (g,) = _raw(spark, data_dir, "global_snapshots")
    return market.stg_global_market(g)


def stg_events(spark, data_dir):
    (e,) = _raw(spark, data_dir, "track_events")
    return product.stg_events(e)


def orders_current(spark, data_dir):
    (o,) = _raw(spark, data_dir, "shop_orders")
    return commerce.orders_current(o)


def charges_current(spark, data_dir):
    (c,) = _raw(spark, data_dir, "card_charges")
    return commerce.charges_current(c)


def stg_orders(spark, data_dir):
    (o,) = _raw(spark, data_dir, "shop_orders")
    return commerce.stg_orders(commerce.orders_current(o))


def stg_charges(spark, data_dir):
    (c,) = _raw(spark, data_dir, "card_charges")
    return commerce.stg_charges(commerce.charges_current(c))


# ---- current-snapshot marts ------------------------------------------------------------------

def mart_asset_performance(spark, data_dir, as_of=None):
    a, fx = _raw(spark, data_dir, "asset_quotes", "fx_quotes")
    return market.mart_asset_performance(
        market.stg_markets(latest_load(a), as_of), market.stg_fx_rates(latest_load(fx)), as_of)


def mart_market_sentiment(spark, data_dir, as_of=None):
    s, g = _raw(spark, data_dir, "sentiment_readings", "global_snapshots")
    return market.mart_market_sentiment(
        market.stg_sentiment(latest_load(s)), market.stg_global_market(latest_load(g), as_of), as_of)


def mart_multi_currency_prices(spark, data_dir, as_of=None):
    a, fx, g = _raw(spark, data_dir, "asset_quotes", "fx_quotes", "global_snapshots")
    rates = market.stg_fx_rates(latest_load(fx))
    perf = market.mart_asset_performance(market.stg_markets(latest_load(a), as_of), rates, as_of)
    return market.mart_multi_currency_prices(perf, rates, market.stg_global_market(latest_load(g), as_of), as_of)


# ---- market history and reports --------------------------------------------------------------

def asset_performance_by_run(spark, data_dir, as_of=None):
    a, fx = _raw(spark, data_dir, "asset_quotes", "fx_quotes")
    return market.asset_performance_by_run(a, fx, as_of)


def multi_currency_prices_by_run(spark, data_dir, as_of=None):
    a, fx, g = _raw(spark, data_dir, "asset_quotes", "fx_quotes", "global_snapshots")
    return market.multi_currency_prices_by_run(a, fx, g, as_of)


def zar_rate_scorecard(spark, data_dir):
    a, fx, g = _raw(spark, data_dir, "asset_quotes", "fx_quotes", "global_snapshots")
    return market.zar_rate_scorecard(a, fx, g)


def top_assets_by_market_cap(spark, data_dir, k: int = 100):
    (a,) = _raw(spark, data_dir, "asset_quotes")
    return market.top_assets_by_market_cap(a, k)


def top_movers_by_run(spark, data_dir):
    (a,) = _raw(spark, data_dir, "asset_quotes")
    return market.top_movers_by_run(a)


def asset_rank_changes(spark, data_dir):
    (a,) = _raw(spark, data_dir, "asset_quotes")
    return market.asset_rank_changes(a)


def asset_daily_ohlc(spark, data_dir):
    (a,) = _raw(spark, data_dir, "asset_quotes")
    return market.asset_daily_ohlc(a)


def asset_daily_volatility(spark, data_dir):
    (a,) = _raw(spark, data_dir, "asset_quotes")
    return market.asset_daily_volatility(market.asset_daily_ohlc(a))


def market_dominance_daily(spark, data_dir):
    (g,) = _raw(spark, data_dir, "global_snapshots")
    return market.market_dominance_daily(g)


def fx_daily_rates(spark, data_dir):
    (fx,) = _raw(spark, data_dir, "fx_quotes")
    return market.fx_daily_rates(fx)


def fx_market_cap_correlation(spark, data_dir):
    fx, g = _raw(spark, data_dir, "fx_quotes", "global_snapshots")
    return market.fx_market_cap_correlation(fx, g)


def sentiment_daily_series(spark, data_dir):
    (s,) = _raw(spark, data_dir, "sentiment_readings")
    return market.sentiment_daily_series(s)


def sentiment_zone_monthly(spark, data_dir):
    (s,) = _raw(spark, data_dir, "sentiment_readings")
    return market.sentiment_zone_monthly(market.sentiment_daily_series(s))


def market_sentiment_by_day(spark, data_dir):
    s, g = _raw(spark, data_dir, "sentiment_readings", "global_snapshots")
    return market.market_sentiment_by_day(s, g)


def run_completeness_report(spark, data_dir):
    a, s, fx, g = _raw(spark, data_dir, "asset_quotes", "sentiment_readings", "fx_quotes", "global_snapshots")
    return market.run_completeness_report(a, s, fx, g)


def fx_missing_rates_report(spark, data_dir):
    a, fx = _raw(spark, data_dir, "asset_quotes", "fx_quotes")
    return market.fx_missing_rates_report(a, fx)


def fx_rate_staleness_report(spark, data_dir):
    (fx,) = _raw(spark, data_dir, "fx_quotes")
    return market.fx_rate_staleness_report(fx)


# ---- landed payloads -------------------------------------------------------------------------

def _ingest(spark, data_dir, feed: str, root: str | None):
    (p,) = _raw(spark, data_dir, "feed_payloads")
    root = root or new_run_folder(spark, f"ingest_{feed}")
    return ingestion.load_feed(spark, p, feed, root)


def ingest_market_payloads(spark, data_dir, root: str | None = None):
    """Flatten landed market responses and append them to the raw asset table under ``root``."""
    return _ingest(spark, data_dir, "markets", root)


def ingest_sentiment_payloads(spark, data_dir, root: str | None = None):
    return _ingest(spark, data_dir, "sentiment", root)


def ingest_fx_payloads(spark, data_dir, root: str | None = None):
    return _ingest(spark, data_dir, "fx", root)


def ingest_global_payloads(spark, data_dir, root: str | None = None):
    return _ingest(spark, data_dir, "global", root)


def daily_market_ingestion(spark, data_dir, root: str | None = None):
    """Load every landed run into raw tables under ``root`` (a fresh folder by default) and
    return the per-run, per-feed load report."""
    (p,) = _raw(spark, data_dir, "feed_payloads")
    root = root or new_run_folder(spark, "daily_market_ingestion")
    return ingestion.load_market_runs(spark, p, root)


def replace_raw_tables(spark, data_dir, root: str | None = None):
    """Publish the four raw market tables as new versions, each switched in one step;
    returns what each table now holds per the published version."""
    tables = _raw(spark, data_dir, *MARKET_TABLES)
    root = root or new_run_folder(spark, "raw_tables")
    for name, df in zip(MARKET_TABLES, tables):
        replace_table(df, root, name)
    parts = [read_published(spark, root, n).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("table"), "rows") for n in MARKET_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---- product ---------------------------------------------------------------------------------

def _staged_events(spark, data_dir):
    (e,) = _raw(spark, data_dir, "track_events")
    return product.stg_events(e)


def _resolved_events(spark, data_dir):
    """Events before deduplication, for models of users and times: a repeated delivery changes no
    first time, first event, flag or active month, so they need no shuffle to drop it."""
    (e,) = _raw(spark, data_dir, "track_events")
    return product.resolve_events(e)


def user_acquisition_profile(spark, data_dir):
    return product.user_acquisition_profile(_resolved_events(spark, data_dir))


def fct_user_retention(spark, data_dir):
    return product.sort_retention(product.fct_user_retention(_resolved_events(spark, data_dir)))


def approx_retention_counts(spark, data_dir):
    return product.sort_retention(product.approx_retention_counts(_resolved_events(spark, data_dir)))


def nfc_vs_signup_retention(spark, data_dir):
    return product.nfc_vs_signup_retention(_resolved_events(spark, data_dir))


def user_monthly_activity(spark, data_dir):
    return product.user_monthly_activity(_staged_events(spark, data_dir))


def daily_active_users(spark, data_dir):
    return product.daily_active_users(_staged_events(spark, data_dir))


def approx_daily_active_users(spark, data_dir):
    return product.approx_daily_active_users(_staged_events(spark, data_dir))


def monthly_active_users(spark, data_dir):
    return product.monthly_active_users(_resolved_events(spark, data_dir))


def event_funnel_monthly(spark, data_dir):
    return product.event_funnel_monthly(_resolved_events(spark, data_dir))


def card_tap_daily(spark, data_dir):
    return product.card_tap_daily(_staged_events(spark, data_dir))


def top_pages_monthly(spark, data_dir):
    return product.top_pages_monthly(_staged_events(spark, data_dir))


def event_taxonomy_audit(spark, data_dir):
    (e,) = _raw(spark, data_dir, "track_events")
    return product.event_taxonomy_audit(e)


def late_event_report(spark, data_dir):
    (e,) = _raw(spark, data_dir, "track_events")
    return product.late_event_report(e)


def quarantine_invalid_events(spark, data_dir, root: str | None = None):
    """Set invalid raw events aside: all raw columns plus the reason go to a quarantine table
    under ``root`` with a per-reason count report; returns (event_id, reason) of the table."""
    (e,) = _raw(spark, data_dir, "track_events")
    root = root or new_run_folder(spark, "event_quarantine")
    replace_table(product.quarantine_events(e), root, "quarantined_events")
    kept = read_published(spark, root, "quarantined_events")
    replace_table(kept.groupBy("reason").agg(F.count(F.lit(1)).alias("rows")), root, "quarantine_report")
    return kept.select("event_id", "reason")


def check_not_null_unified_user(spark, data_dir):
    return product.check_not_null_unified_user(_staged_events(spark, data_dir))


def check_accepted_event_names(spark, data_dir):
    return product.check_accepted_event_names(_staged_events(spark, data_dir))


def identity_stitching(spark, data_dir):
    (e,) = _raw(spark, data_dir, "track_events")
    return identity.identity_stitching(e)


def retention_stitched(spark, data_dir):
    (e,) = _raw(spark, data_dir, "track_events")
    return product.sort_retention(identity.retention_stitched(product.stg_events(e), e))


# ---- commerce --------------------------------------------------------------------------------

def _ledger(spark, data_dir):
    o, c = _raw(spark, data_dir, "shop_orders", "card_charges")
    return commerce.fct_revenue_by_channel(
        commerce.stg_orders(commerce.orders_current(o)), commerce.stg_charges(commerce.charges_current(c)))


def fct_revenue_by_channel(spark, data_dir, root: str | None = None):
    """The ledger, written partitioned by revenue month under ``root``, checked (colliding
    transaction ids fail the unique check, and a failing ledger is not published), and read
    back from the written version newest first."""
    root = root or new_run_folder(spark, "revenue_ledger")
    build = builds.Build(spark, root)
    written = build.write({"fct_revenue_by_channel": _ledger(spark, data_dir)},
                          partition_by={"fct_revenue_by_channel": ["revenue_month"]})
    build.gate(["fct_revenue_by_channel"])
    return commerce.sort_ledger(written["fct_revenue_by_channel"])


def _shop_rows(spark, data_dir):
    (o,) = _raw(spark, data_dir, "shop_orders")
    return commerce.conform_orders(commerce.stg_orders(commerce.orders_current(o)))


def _transactions(spark, data_dir):
    """The ledger's transactions for reports that need no running totals."""
    (c,) = _raw(spark, data_dir, "card_charges")
    charges = commerce.conform_charges(commerce.stg_charges(commerce.charges_current(c)))
    return commerce.ledger_rows(_shop_rows(spark, data_dir), charges)


def check_unique_transactions(spark, data_dir):
    from cairn.operators.quality import check_unique

    return check_unique(_transactions(spark, data_dir), "transaction_id")


def revenue_monthly_by_line(spark, data_dir):
    return commerce.revenue_monthly_by_line(_transactions(spark, data_dir))


def revenue_by_country_month(spark, data_dir):
    return commerce.revenue_by_country_month(commerce.ledger_rows(_shop_rows(spark, data_dir)))


def customer_revenue_summary(spark, data_dir):
    return commerce.customer_revenue_summary(_transactions(spark, data_dir))


def order_value_percentiles(spark, data_dir):
    return commerce.order_value_percentiles(commerce.ledger_rows(_shop_rows(spark, data_dir)))


def subscription_mrr_monthly(spark, data_dir):
    (c,) = _raw(spark, data_dir, "card_charges")
    return commerce.subscription_mrr_monthly(commerce.stg_charges(commerce.charges_current(c)))


def refund_summary_monthly(spark, data_dir):
    (c,) = _raw(spark, data_dir, "card_charges")
    return commerce.refund_summary_monthly(commerce.stg_charges(commerce.charges_current(c)))


def payment_failures_by_code(spark, data_dir):
    (c,) = _raw(spark, data_dir, "card_charges")
    return commerce.payment_failures_by_code(commerce.charges_current(c))


def order_status_transitions(spark, data_dir):
    (o,) = _raw(spark, data_dir, "shop_orders")
    return commerce.order_status_transitions(o)


# ---- builds ----------------------------------------------------------------------------------

def _all_raw(spark, data_dir) -> dict[str, DataFrame]:
    names = MARKET_TABLES + COMMERCE_TABLES
    return dict(zip(names, _raw(spark, data_dir, *names)))


def market_build(spark, data_dir, root: str | None = None, as_of=None):
    root = root or new_run_folder(spark, "market_build")
    _, report = builds.build_market(spark, _all_raw(spark, data_dir), root, as_of)
    return report


def commerce_build(spark, data_dir, root: str | None = None):
    root = root or new_run_folder(spark, "commerce_build")
    _, report = builds.build_commerce(spark, _all_raw(spark, data_dir), root)
    return report


def quality_gate(spark, data_dir, root: str | None = None, as_of=None):
    root = root or new_run_folder(spark, "quality_gate")
    return builds.quality_gate(spark, _all_raw(spark, data_dir), root, as_of)


def daily_refresh(spark, data_dir, root: str | None = None, as_of=None):
    """Ingest the landed responses into the raw market tables, rebuild both families on the
    combined raw data, check everything and publish what passes; returns the check report.
    The commerce family does not wait for ingestion: the two branches run concurrently."""
    root = root or new_run_folder(spark, "daily_refresh")
    raw = _all_raw(spark, data_dir)
    (p,) = _raw(spark, data_dir, "feed_payloads")

    def market_branch():
        ingestion.load_market_runs(spark, p, f"{root}/landed")
        combined = dict(raw)
        for table in MARKET_TABLES:
            combined[table] = raw[table].unionByName(ingestion.read_raw(spark, f"{root}/landed", table))
        return builds.build_market(spark, combined, f"{root}/market", as_of)[1]

    reports = builds.run_concurrently({
        "market": market_branch,
        "commerce": lambda: builds.build_commerce(spark, raw, f"{root}/commerce")[1],
    })
    return reports["market"].unionByName(reports["commerce"])


# ---- added analyses --------------------------------------------------------------------------

def market_concentration_by_run(spark, data_dir):
    (a,) = _raw(spark, data_dir, "asset_quotes")
    return market.market_concentration_by_run(a)


def sentiment_next_day_move(spark, data_dir):
    s, g = _raw(spark, data_dir, "sentiment_readings", "global_snapshots")
    return market.sentiment_next_day_move(s, g)


def revenue_daily_by_line(spark, data_dir):
    return commerce.revenue_daily_by_line(_transactions(spark, data_dir))


# ---- sessions, attribution and reconciliation ------------------------------------------------

def user_sessions(spark, data_dir):
    (e,) = _raw(spark, data_dir, "track_events")
    return product.user_sessions(e)


def anonymous_event_attribution(spark, data_dir):
    return identity.anonymous_event_attribution(*_raw(spark, data_dir, "track_events", "identify_calls"))


def _staged_orders_and_charges(spark, data_dir):
    """Staged orders, the staged charges of each log, and the customers of the card processor."""
    o, card, checkout, customers = _raw(spark, data_dir, "shop_orders", "card_charges", "checkout_charges", "card_customers")
    staged = {name: commerce.stg_charges(commerce.charges_current(c)) for name, c in (("card_charges", card), ("checkout_charges", checkout))}
    return commerce.stg_orders(commerce.orders_current(o)), staged, customers


def order_charge_reconciliation(spark, data_dir):
    orders, staged, customers = _staged_orders_and_charges(spark, data_dir)
    return reconciliation.order_charge_reconciliation(orders, reconciliation.charges_of_sources(**staged), customers)


def tracked_order_audit(spark, data_dir):
    e, o = _raw(spark, data_dir, "track_events", "shop_orders")
    return reconciliation.tracked_order_audit(commerce.orders_current(o), product.stg_events(e))


def purchase_attribution_monthly(spark, data_dir):
    (e,) = _raw(spark, data_dir, "track_events")
    return purchase_credit.purchase_attribution_monthly(product.stg_events(e))


def customer_value_cohorts(spark, data_dir):
    return commerce.customer_value_cohorts(_transactions(spark, data_dir))


def event_property_drift(spark, data_dir):
    (e,) = _raw(spark, data_dir, "track_events")
    return product.event_property_drift(e)


def daily_metric_alerts(spark, data_dir):
    e, g, fx, s = _raw(spark, data_dir, "track_events", "global_snapshots", "fx_quotes", "sentiment_readings")
    return alerts.daily_metric_alerts(alerts.daily_metrics(product.stg_events(e), _transactions(spark, data_dir), g, fx, s))


# ---- figures and batches that are written once -----------------------------------------------

def monthly_revenue_close(spark, data_dir, root: str | None = None):
    """Close the months that have ended since the last run under ``root`` and report all restatements."""
    o, c = _raw(spark, data_dir, "shop_orders", "card_charges")
    return revenue_close.monthly_revenue_close(spark, o, c, root or new_run_folder(spark, "revenue_close"))


def consolidated_revenue_usd(spark, data_dir, root: str | None = None):
    """Publish the ledger in dollars, each payment counted once, under ``root`` and sum it by month and line."""
    orders, staged, customers = _staged_orders_and_charges(spark, data_dir)
    (fx,) = _raw(spark, data_dir, "fx_quotes")
    matches = reconciliation.order_charge_reconciliation(orders, reconciliation.charges_of_sources(**staged), customers)
    ledger = dollar_revenue.dollar_ledger(
        orders, staged["card_charges"], matches.where("charge_source = 'card_charges'"), market.fx_daily_rates(fx))
    return dollar_revenue.consolidated_revenue_usd(spark, ledger, root or new_run_folder(spark, "dollar_revenue"))


def profile_sync_batches(spark, data_dir, root: str | None = None):
    """Write the profile batches of all days since the last run under ``root`` and return all batches."""
    (e,) = _raw(spark, data_dir, "track_events")
    root = root or new_run_folder(spark, "profile_sync")
    profile_sync.sync_profiles(spark, e, root)
    return profile_sync.profile_batches(spark, root)


def user_return_scores(spark, data_dir, root: str | None = None):
    """Score all users; the model and its quality on test users are kept under ``root``."""
    (e,) = _raw(spark, data_dir, "track_events")
    return return_scores.user_return_scores(spark, e, root or new_run_folder(spark, "return_scores"))


# ---- runs in sequence ------------------------------------------------------------------------

def asset_listing_churn(spark, data_dir):
    (a,) = _raw(spark, data_dir, "asset_quotes")
    return market.asset_listing_churn(a)


def market_index_by_run(spark, data_dir):
    (a,) = _raw(spark, data_dir, "asset_quotes")
    return market.market_index_by_run(a)


def fx_cross_rates(spark, data_dir):
    return market.fx_cross_rates(*_raw(spark, data_dir, "fx_quotes", "fx_direct_quotes"))
