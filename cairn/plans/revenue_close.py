"""Monthly revenue as it was known when the month ended, beside what is known now.

A month's closed figures rest only on rows loaded before the next month began. They are written once,
transaction by transaction; later runs add newly ended months, never touch the stored ones, and
report what late loads and refunds have changed since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.money import exact_cents
from cairn.functions.time import instant, month_start
from cairn.operators.dedup import top_row_per_key
from cairn.plans import commerce
from cairn.sources.sinks import current_version, publish_many, read_batches, read_published, write_batch, write_version

_CLOSED = "revenue_month timestamp, business_line string, transaction_id string, cents decimal(18,2)"
_LINE = ["revenue_month", "business_line"]


def known_at_month_end(versions: DataFrame, key: str, created: Column, version: Column, months: Column) -> DataFrame:
    """The version of each record that was current when the month ended to which the record belongs.

    ``created`` gives the month, and ``months`` tells for a column ``__month`` which months are wanted.
    A record whose versions name different months is judged at the end of each.
    """
    own = versions.withColumn("__own", month_start(created))
    every = own.withColumn("__months", F.collect_set("__own").over(Window.partitionBy(key))).withColumn("__month", F.explode("__months"))
    in_time = every.where(months & (F.col("_ingested_at") < F.add_months("__month", 1).cast("timestamp")))
    latest = top_row_per_key(in_time, [key, "__month"], [version.desc_nulls_last()])
    return latest.where(F.col("__own") == F.col("__month")).drop("__own", "__month", "__months")


def _transactions(orders: DataFrame, charges: DataFrame) -> DataFrame:
    ledger = commerce.ledger_rows(commerce.conform_orders(commerce.stg_orders(orders)), commerce.conform_charges(commerce.stg_charges(charges)))
    return ledger.select(*_LINE, "transaction_id", exact_cents("net_revenue").alias("cents"))


def close_months(spark: SparkSession, shop_orders: DataFrame, card_charges: DataFrame, root: str) -> None:
    """Store the figures of all months that have ended since the last run.

    A month has ended when a row of either log was loaded after it. Figures and the time up to which
    months are closed are published in one step, so a run that stops halfway is simply repeated.
    """
    loads = shop_orders.select("_ingested_at").unionByName(card_charges.select("_ingested_at"))
    until = loads.agg(month_start(F.max("_ingested_at")).alias("until"))
    since = read_published(spark, root, "closed_until").first()["until"] if current_version(spark, root, "closed_until") else None
    end = until.first()["until"]
    if end is None or (since is not None and end <= since):
        return
    months = F.col("__month") < F.lit(end)
    if since is not None:
        months &= F.col("__month") >= F.lit(since)
    closed = _transactions(
        known_at_month_end(shop_orders, "order_id", instant("created_at"), instant("updated_at"), months),
        known_at_month_end(card_charges, "charge_id", instant("created"), F.col("_ingested_at"), months))
    figures = write_batch(closed, root, "closed_revenue")
    publish_many(spark, root, [figures, ("closed_until", *write_version(until, root, "closed_until"))])


def monthly_revenue_close(spark: SparkSession, shop_orders: DataFrame, card_charges: DataFrame, root: str) -> DataFrame:
    """Close the months that have ended, then compare all closed figures with the current ones."""
    close_months(spark, shop_orders, card_charges, root)
    if not current_version(spark, root, "closed_until"):
        until = F.lit(None).cast("timestamp")
    else:
        until = F.lit(read_published(spark, root, "closed_until").first()["until"])
    current = _transactions(commerce.orders_current(shop_orders), commerce.charges_current(card_charges)).where(F.col("revenue_month") < until)
    closed = read_batches(spark, root, "closed_revenue", _CLOSED)
    both = (closed.withColumnRenamed("cents", "was").withColumn("closed", F.lit(True))
            .join(current.withColumnRenamed("cents", "is").withColumn("current", F.lit(True)), [*_LINE, "transaction_id"], "full"))
    was, now = (F.coalesce(F.sum(c), F.lit(0).cast("decimal(18,2)")) for c in ("was", "is"))
    return both.groupBy(*_LINE).agg(
        F.count("closed").alias("closed_transactions"), F.count("current").alias("current_transactions"),
        F.count_if(F.col("closed").isNull()).alias("added_transactions"), F.count_if(F.col("current").isNull()).alias("removed_transactions"),
        was.cast("double").alias("closed_revenue"), now.cast("double").alias("current_revenue"), (now - was).cast("double").alias("restatement"))
