"""Match shop orders with card charges, to find payments that the ledger counts twice.

The two logs share no id. An order and a charge match when the same person pays the same amount
within a day. Times are compared within day buckets, so a customer's orders never meet all of their
charges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.money import exact_cents
from cairn.operators.cleaning import filter_equals
from cairn.operators.slices import seconds_between
from cairn.plans.commerce import union_revenue

MATCH_SECONDS = 24 * 3600

_KEYS = ["__person", "__cents", "__currency", "__bucket"]


def charges_of_sources(**sources: DataFrame) -> DataFrame:
    """Staged charges of several tables, each with the table's name as ``charge_source``."""
    return union_revenue(*[charges.withColumn("charge_source", F.lit(name)) for name, charges in sources.items()])


def order_charge_reconciliation(orders: DataFrame, charges: DataFrame, customers: DataFrame, seconds: int = MATCH_SECONDS) -> DataFrame:
    """One row for each staged order and charge that match: same person, amount to the cent and
    currency, and at most ``seconds`` apart.

    ``customers`` gives the shop's customer id for that of the card processor. ``is_best`` marks the
    matches that are the closest in time on both sides, so no order or charge has two of them.
    """
    bucket = f"unix_micros({{}}) div {seconds * 1_000_000}L"
    paid = filter_equals(orders, {"financial_status": "paid"}).where("total_price > 0").select(
        "order_id", F.col("total_price").alias("amount"), "order_created_at", F.col("customer_id").alias("__person"),
        exact_cents("total_price").alias("__cents"), F.lower("currency").alias("__currency"),
        F.explode(F.expr(f"sequence({bucket} - 1, {bucket} + 1)".format(*["order_created_at"] * 2))).alias("__bucket"))
    people = customers.where(F.col("shop_customer_id").isNotNull()).select("customer_id", F.col("shop_customer_id").alias("__person"))
    taken = filter_equals(charges, {"charge_status": "succeeded"}).join(people, "customer_id").select(
        "charge_source", "charge_id", "charge_created_at", "__person", exact_cents("amount_usd").alias("__cents"),
        F.lower("currency").alias("__currency"), F.expr(bucket.format("charge_created_at")).alias("__bucket"))

    apart = seconds_between("order_created_at", "charge_created_at")
    matches = paid.join(taken, _KEYS).withColumn("seconds_apart", apart).where(F.abs("seconds_apart") <= seconds)
    of_order = Window.partitionBy("order_id").orderBy(F.abs("seconds_apart"), "charge_source", "charge_id")
    of_charge = Window.partitionBy("charge_source", "charge_id").orderBy(F.abs("seconds_apart"), "order_id")
    return matches.select(
        "order_id", "charge_source", "charge_id", "amount", "seconds_apart",
        ((F.row_number().over(of_order) == 1) & (F.row_number().over(of_charge) == 1)).alias("is_best"))


def tracked_order_audit(orders: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Compare the purchases that were tracked with the shop's current orders, whatever their status.

    One row for each order id on either side. An order that was tracked several times is compared by
    its first event.
    """
    bought = staged_events.where((F.col("event_name_clean") == "purchase") & F.col("order_id").isNotNull())
    by_time = F.struct(F.col("timestamp").isNull(), "timestamp", "event_id")
    tracked = bought.groupBy("order_id").agg(F.count(F.lit(1)).alias("tracked_events"), F.min_by("revenue", by_time).alias("tracked_revenue"))
    sold = orders.select("order_id", F.coalesce(F.col("total_price").cast("double"), F.lit(0.0)).alias("order_total"))
    outcome = (F.when(F.col("tracked_events").isNull(), "untracked").when(F.col("order_total").isNull(), "unknown_order")
               .when(F.abs(F.col("order_total") - F.col("tracked_revenue")) < 0.005, "agrees").otherwise("differs"))
    return sold.join(tracked, "order_id", "full").select(
        "order_id", outcome.alias("outcome"), F.coalesce("tracked_events", F.lit(0)).alias("tracked_events"), "order_total", "tracked_revenue")
