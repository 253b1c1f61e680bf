"""End-to-end builds: write models as table versions, check them, publish those that pass.

Every model is written once as a new version and read back; checks and downstream models
read the written version, so lineage stays short and a lost executor never recomputes the
whole chain. Models that do not depend on each other are written by concurrent Spark jobs.
The check report is a small table; it and every model whose checks all pass are published
by one pointer append, so they switch together; a failing model keeps its previous version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.dedup import latest_load
from cairn.plans import commerce, market, product
from cairn.plans.checks import COMMERCE_CHECKED_MODELS, MODEL_RULES, quality_report
from cairn.sources.sinks import publish_many, publish_view, write_version

REPORT = "quality_report"


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions as concurrent jobs of the same application."""
    if len(tasks) == 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: fut.result() for name, fut in futures.items()}


class Build:
    """Writes model versions under ``root`` and remembers them until publication."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.versions: dict[str, tuple[str, str, int]] = {}
        self.tables: dict[str, DataFrame] = {}

    def write(self, models: dict[str, DataFrame], partition_by: dict[str, Sequence[str]] | None = None
              ) -> dict[str, DataFrame]:
        """Write independent models concurrently; returns each as read back from its version."""
        parts = partition_by or {}
        written = run_concurrently({
            name: (lambda df=df, name=name: write_version(df, self.root, name, parts.get(name, ())))
            for name, df in models.items()
        })
        out = {}
        for name, (version, path, rows) in written.items():
            self.versions[name] = (version, path, rows)
            out[name] = self.tables[name] = self.spark.read.parquet(path).select(*models[name].columns)
        return out

    def gate(self, checked: Sequence[str]) -> DataFrame:
        """Check the named models, keep the report as a table, and publish the report with
        every model that passed (models without declared checks pass)."""
        report = quality_report({name: self.tables[name] for name in checked})
        version, path, rows = write_version(report, self.root, REPORT)
        kept = self.spark.read.parquet(path)
        failing = {r["model"] for r in kept.where(~F.col("passed")).select("model").distinct().collect()}
        passing = {name: ver for name, ver in self.versions.items() if name not in failing}
        publish_many(self.spark, self.root, [(REPORT, version, path, rows)] + [
            (name, v, p, n) for name, (v, p, n) in passing.items()])
        # later models and SQL readers of this session see the published versions by name
        for name in passing:
            publish_view(self.tables[name], name)
        return kept


def build_market(spark: SparkSession, raw: dict[str, DataFrame], root: str, as_of=None) -> tuple[Build, DataFrame]:
    """Market family from each raw table's latest load; returns the build and its report."""
    b = Build(spark, root)
    staged = b.write({
        "stg_markets": market.stg_markets(latest_load(raw["asset_quotes"]), as_of),
        "stg_sentiment": market.stg_sentiment(latest_load(raw["sentiment_readings"])),
        "stg_fx_rates": market.stg_fx_rates(latest_load(raw["fx_quotes"])),
        "stg_global_market": market.stg_global_market(latest_load(raw["global_snapshots"]), as_of),
    })
    rates, global_market = staged["stg_fx_rates"], staged["stg_global_market"]
    marts = b.write({
        "mart_asset_performance": market.mart_asset_performance(staged["stg_markets"], rates, as_of),
        "mart_market_sentiment": market.mart_market_sentiment(staged["stg_sentiment"], global_market, as_of),
    })
    b.write({"mart_multi_currency_prices": market.mart_multi_currency_prices(
        marts["mart_asset_performance"], rates, global_market, as_of)})
    return b, b.gate([m for m in MODEL_RULES if m in b.tables])


def build_commerce(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> tuple[Build, DataFrame]:
    """Events, orders, charges, revenue ledger and retention from the raw logs."""
    b = Build(spark, root)
    first = b.write({
        "orders_current": commerce.orders_current(raw["shop_orders"]),
        "charges_current": commerce.charges_current(raw["card_charges"]),
        "stg_events": product.stg_events(raw["track_events"]),
    })
    second = b.write({
        "stg_orders": commerce.stg_orders(first["orders_current"]),
        "stg_charges": commerce.stg_charges(first["charges_current"]),
        "fct_user_retention": product.fct_user_retention(first["stg_events"]),
    })
    b.write({"fct_revenue_by_channel": commerce.fct_revenue_by_channel(second["stg_orders"], second["stg_charges"])},
            partition_by={"fct_revenue_by_channel": ["revenue_month"]})
    return b, b.gate(COMMERCE_CHECKED_MODELS)


def quality_gate(spark: SparkSession, raw: dict[str, DataFrame], root: str, as_of=None) -> DataFrame:
    """All declared checks of the ten checked models; the two families build concurrently."""
    reports = run_concurrently({
        "market": lambda: build_market(spark, raw, f"{root}/market", as_of)[1],
        "commerce": lambda: build_commerce(spark, raw, f"{root}/commerce")[1],
    })
    return reports["market"].unionByName(reports["commerce"])
