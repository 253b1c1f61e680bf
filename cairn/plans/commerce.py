"""Commerce family: current order and charge state, staging, the revenue ledger and reports.

Orders and charges arrive as logs of versions. The current state is one shuffle on the
record id; the ledger adds running totals through range-sliced prefix sums
(``cairn.operators.running``), so no step funnels the fact table through one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.money import exact_cents, minor_to_major, net_minor_to_major, safe_percentage
from cairn.functions.time import instant, month_start, months_between_starts
from cairn.operators.cleaning import (
    cast_columns, fill_defaults, filter_equals, filter_status, lowercase_columns, subscription_flag,
)
from cairn.operators.dedup import distinct_rows, latest_per_key
from cairn.operators.running import running_totals

# Order states staging keeps (lower-cased, exact match).
ORDER_STATES_KEPT = ["paid", "partially_paid", "refunded", "partially_refunded"]
# Charge states staging keeps (lower-cased, exact match).
CHARGE_STATES_KEPT = ["succeeded", "refunded", "partially_refunded"]

# Ledger business lines: (business_line, revenue_source, acquisition_channel).
ORDER_LINE = ("ecommerce", "shopify")
SUBSCRIPTION_LINE = ("saas", "stripe_subscription", "subscription")
ONE_TIME_LINE = ("digital", "stripe_onetime", "direct")
BUSINESS_LINES = [ORDER_LINE[0], SUBSCRIPTION_LINE[0], ONE_TIME_LINE[0]]

LEDGER_COLUMNS = [
    "revenue_month", "transaction_id", "customer_id", "business_line", "revenue_source",
    "gross_revenue", "discounts", "net_revenue", "country", "acquisition_channel", "transaction_at",
    "cumulative_revenue_by_line", "cumulative_total_revenue",
]


# ---- current state ---------------------------------------------------------------------------

def orders_current(shop_orders: DataFrame) -> DataFrame:
    """The latest version of every order (greatest updated_at instant, offsets respected)."""
    return latest_per_key(shop_orders, ["order_id"], instant("updated_at"))


def charges_current(card_charges: DataFrame) -> DataFrame:
    """The latest version of every charge (greatest load time)."""
    return latest_per_key(card_charges, ["charge_id"], "_ingested_at")


# ---- staging ---------------------------------------------------------------------------------

MONEY_TEXT = ["total_price", "subtotal_price", "total_discounts", "total_tax"]
STG_ORDERS_COLUMNS = [
    "order_id", "order_number", "customer_id", "customer_email", "financial_status", "fulfillment_status",
    "total_price", "subtotal_price", "total_discounts", "total_tax", "currency", "line_items_count",
    "source_name", "referring_site", "shipping_country", "shipping_city", "order_created_at",
    "order_updated_at", "order_processed_at", "_ingested_at",
]


def stg_orders(current: DataFrame) -> DataFrame:
    """Cleaned current orders: defaults, typed money and instants, lower-cased states, and
    only paid or refunded states."""
    renamed = current.withColumnsRenamed({
        "shipping_address_country": "shipping_country", "shipping_address_city": "shipping_city",
        "created_at": "order_created_at", "updated_at": "order_updated_at", "processed_at": "order_processed_at",
    })
    typed = cast_columns(renamed, {**{c: "double" for c in MONEY_TEXT}, "line_items_count": "long",
                                   "order_created_at": "timestamp", "order_updated_at": "timestamp",
                                   "order_processed_at": "timestamp"})
    filled = fill_defaults(typed, {"customer_email": "unknown", "source_name": "unknown", "line_items_count": 0,
                                   **{c: 0.0 for c in MONEY_TEXT}})
    lowered = lowercase_columns(filled, ["financial_status", "fulfillment_status", "shipping_country", "shipping_city"])
    return filter_status(lowered, "financial_status", ORDER_STATES_KEPT).select(*STG_ORDERS_COLUMNS)


def stg_charges(current: DataFrame) -> DataFrame:
    """Cleaned current charges: dollars, net of refunds, subscription flag, lower-cased state,
    and only settled or refunded charges."""
    staged = current.select(
        "charge_id", "payment_intent_id", "customer_id",
        minor_to_major("amount").alias("amount_usd"),
        minor_to_major("amount_refunded").alias("amount_refunded_usd"),
        net_minor_to_major("amount", "amount_refunded").alias("net_amount_usd"),
        "currency",
        F.col("status").alias("charge_status"),
        "payment_method_type", "card_brand", "card_last4",
        subscription_flag().alias("is_subscription"),
        "subscription_id", "invoice_id", "failure_code", "failure_message",
        instant("created").alias("charge_created_at"),
        "_ingested_at",
    )
    lowered = lowercase_columns(staged, ["charge_status", "payment_method_type"])
    return filter_status(lowered, "charge_status", CHARGE_STATES_KEPT)


# ---- ledger ----------------------------------------------------------------------------------

def conform_orders(orders: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Paid orders as ledger rows, with the staged columns ``also`` added."""
    line, source = ORDER_LINE
    return filter_equals(orders, {"financial_status": "paid"}).select(
        F.col("order_id").alias("transaction_id"), "customer_id",
        F.lit(line).alias("business_line"), F.lit(source).alias("revenue_source"),
        F.col("total_price").alias("gross_revenue"), F.col("total_discounts").alias("discounts"),
        (F.col("total_price") - F.col("total_discounts")).alias("net_revenue"),
        F.col("shipping_country").alias("country"), F.col("source_name").alias("acquisition_channel"),
        F.col("order_created_at").alias("transaction_at"), *also,
    )


def conform_charges(charges: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Succeeded charges as ledger rows, with the staged columns ``also`` added; subscription and
    one-time charges differ only in three tags, so one projection of one scan serves both lines."""
    sub = F.col("is_subscription")

    def tag(i: int) -> F.Column:
        return F.when(sub, F.lit(SUBSCRIPTION_LINE[i])).otherwise(F.lit(ONE_TIME_LINE[i]))

    return filter_equals(charges, {"charge_status": "succeeded"}).select(
        F.col("charge_id").alias("transaction_id"), "customer_id",
        tag(0).alias("business_line"), tag(1).alias("revenue_source"),
        F.col("net_amount_usd").alias("gross_revenue"), F.col("amount_refunded_usd").alias("discounts"),
        F.col("net_amount_usd").alias("net_revenue"),
        F.lit(None).cast("string").alias("country"), tag(2).alias("acquisition_channel"),
        F.col("charge_created_at").alias("transaction_at"), *also,
    )


def union_revenue(*branches: DataFrame) -> DataFrame:
    """UNION ALL of ledger branches (duplicates kept)."""
    return reduce(DataFrame.unionByName, branches)


def ledger_rows(*branches: DataFrame) -> DataFrame:
    """Ledger transactions with their revenue month, without running totals."""
    return union_revenue(*branches).withColumn("revenue_month", month_start("transaction_at"))


def fct_revenue_by_channel(orders: DataFrame, charges: DataFrame, slices: int | None = None) -> DataFrame:
    """The unified revenue ledger with running totals per business line and overall, ordered
    by (transaction_at, transaction_id). Unsorted; ``sort_ledger`` gives the report order."""
    ledger = ledger_rows(conform_orders(orders), conform_charges(charges))
    totals = running_totals(
        ledger, "net_revenue", ["transaction_at", "transaction_id"],
        {"cumulative_revenue_by_line": ["business_line"], "cumulative_total_revenue": []},
        slices=slices,
    )
    return totals.select(*LEDGER_COLUMNS)


def sort_ledger(ledger: DataFrame) -> DataFrame:
    """Newest transactions first; remaining key columns break ties."""
    return ledger.orderBy(F.col("transaction_at").desc_nulls_last(), F.col("transaction_id").desc(),
                          F.col("business_line").asc())


# ---- reports over the ledger -----------------------------------------------------------------

def _exact_sum(c: str) -> F.Column:
    return F.sum(exact_cents(c)).cast("double")


def revenue_monthly_by_line(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("revenue_month", "business_line").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("customer_id").alias("customers"),
        _exact_sum("gross_revenue").alias("gross_revenue"),
        _exact_sum("discounts").alias("discounts"),
        _exact_sum("net_revenue").alias("net_revenue"),
    )


def revenue_by_country_month(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("business_line") == ORDER_LINE[0]).groupBy(
        "revenue_month", "country", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("orders"), _exact_sum("net_revenue").alias("net_revenue"))


def customer_revenue_summary(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("business_line").alias("business_lines"),
        F.count(F.lit(1)).alias("transactions"),
        _exact_sum("net_revenue").alias("net_revenue"),
        F.min("transaction_at").alias("first_transaction_at"),
        F.max("transaction_at").alias("last_transaction_at"),
    )


def customer_value_cohorts(ledger: DataFrame) -> DataFrame:
    """What customers have spent, by the month of their first purchase and the months since.

    Every cohort has a row for each month up to the ledger's last one, also where it spent nothing.
    """
    rows = ledger.where(F.col("customer_id").isNotNull() & F.col("revenue_month").isNotNull())
    monthly = rows.groupBy("customer_id", "revenue_month").agg(F.sum(exact_cents("net_revenue")).alias("__cents"))
    of_customer = monthly.withColumn("cohort_month", F.min("revenue_month").over(Window.partitionBy("customer_id")))
    cells = of_customer.groupBy("cohort_month", "revenue_month").agg(
        F.count(F.lit(1)).alias("__active"), F.coalesce(F.sum("__cents"), F.lit(0)).alias("__cents"))

    # From here on there is at most one row for each pair of months.
    by_month = Window.partitionBy("cohort_month").orderBy("revenue_month")
    after_last = F.add_months(F.max("revenue_month").over(Window.partitionBy(F.lit(1))), 1)
    until = F.coalesce(F.lead("revenue_month").over(by_month), after_last)
    filled = cells.select(
        "cohort_month", F.first("__active").over(by_month).alias("cohort_customers"), "__active", "__cents",
        months_between_starts("revenue_month", "cohort_month").alias("__from"), months_between_starts(until, "revenue_month").alias("__gap"),
    ).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__gap") - 1)).alias("__nth"))
    spent = F.when(F.col("__nth") == 0, F.col("__cents")).otherwise(0)
    to_date = F.sum(spent).over(Window.partitionBy("cohort_month").orderBy("months_since_first")).cast("double")
    return filled.withColumn("months_since_first", F.col("__from") + F.col("__nth")).select(
        "cohort_month", "months_since_first", "cohort_customers",
        F.when(F.col("__nth") == 0, F.col("__active")).otherwise(0).alias("active_customers"),
        spent.cast("double").alias("revenue"), to_date.alias("cumulative_revenue"),
        (to_date / F.col("cohort_customers")).alias("revenue_per_customer"))


def order_value_percentiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order value per month (rank error at most
    1/accuracy of the month's orders)."""
    rows = ledger.where((F.col("business_line") == ORDER_LINE[0]) & F.col("gross_revenue").isNotNull())
    return rows.groupBy("revenue_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("gross_revenue", 0.5, accuracy).alias("median_gross"),
        F.percentile_approx("gross_revenue", 0.9, accuracy).alias("p90_gross"),
    )


def subscription_mrr_monthly(staged_charges: DataFrame) -> DataFrame:
    """Monthly recurring revenue with active, new and churned subscriptions."""
    subs = staged_charges.where((F.col("charge_status") == "succeeded") & F.col("is_subscription")).withColumn(
        "month", month_start("charge_created_at"))
    per_month = subs.groupBy("month").agg(
        _exact_sum("net_amount_usd").alias("mrr_usd"),
        F.count_distinct("subscription_id").alias("active_subscriptions"),
    )
    active = subs.groupBy("subscription_id", "month").agg(F.lit(1).alias("__one")).drop("__one")
    by_sub = Window.partitionBy("subscription_id").orderBy("month")
    marked = active.select(
        "subscription_id", "month",
        F.lag("month").over(by_sub).isNull().alias("__first"),
        F.lead("month").over(by_sub).alias("__next"),
    )
    new = marked.where("__first").groupBy("month").agg(F.count(F.lit(1)).alias("new_subscriptions"))
    following = F.add_months(F.col("month"), 1).cast("timestamp")
    churn = (
        marked.where(F.col("__next").isNull() | (F.col("__next") != following))
        .groupBy(following.alias("month"))
        .agg(F.count(F.lit(1)).alias("churned_subscriptions"))
    )
    return (
        per_month.join(new, "month", "left").join(churn, "month", "left")
        .select("month", "mrr_usd", "active_subscriptions",
                F.coalesce("new_subscriptions", F.lit(0)).cast("long").alias("new_subscriptions"),
                F.coalesce("churned_subscriptions", F.lit(0)).cast("long").alias("churned_subscriptions"))
    )


def refund_summary_monthly(staged_charges: DataFrame) -> DataFrame:
    """Monthly refund volume and rate over settled and refunded charges."""
    rows = staged_charges.withColumn("month", month_start("charge_created_at"))
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("charges"),
        F.count_if(F.col("amount_refunded_usd") > 0).alias("refunded_charges"),
        F.sum(exact_cents("amount_usd")).alias("__amount"),
        F.sum(exact_cents("amount_refunded_usd")).alias("__refunded"),
    )
    # the exact decimal sums feed a double ratio, rounded once (no intermediate decimal rounding)
    rate = safe_percentage(F.col("__refunded").cast("double"), F.col("__amount").cast("double"))
    return agg.select(
        "month", "charges", F.col("refunded_charges").cast("long"),
        F.col("__amount").cast("double").alias("amount_usd"),
        F.col("__refunded").cast("double").alias("refunded_usd"),
        rate.alias("refund_rate_pct"),
    )


def payment_failures_by_code(current_charges: DataFrame) -> DataFrame:
    """Monthly failed payments by failure reason (the charges revenue staging drops)."""
    failed = current_charges.where(F.lower("status") == "failed").withColumn(
        "month", month_start(instant("created")))
    return failed.groupBy("month", "failure_code").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("customer_id").alias("customers"),
        (F.sum("amount") / F.lit(100.0)).alias("amount_usd"),
    )


def order_status_transitions(shop_orders: DataFrame) -> DataFrame:
    """How orders move between financial states across their versions."""
    versions = distinct_rows(shop_orders).select(
        "order_id", F.lower("financial_status").alias("to_status"),
        instant("updated_at").alias("__at"), "_ingested_at",
    )
    by_order = Window.partitionBy("order_id").orderBy("__at", "_ingested_at", "to_status")
    moves = versions.withColumn("from_status", F.lag("to_status").over(by_order))
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders"))


# ---- added analyses --------------------------------------------------------------------------

def revenue_daily_by_line(ledger: DataFrame) -> DataFrame:
    """Daily transactions and net revenue per business line with the line's running total.
    The window runs over the (days x lines) aggregate, never over ledger rows."""
    daily = ledger.groupBy(F.to_date("transaction_at").alias("day"), "business_line").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(exact_cents("net_revenue")).alias("__net"))
    to_date = Window.partitionBy("business_line").orderBy(F.col("day").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, 0)
    return daily.select(
        "day", "business_line", "transactions", F.col("__net").cast("double").alias("net_revenue"),
        F.sum("__net").over(to_date).cast("double").alias("cumulative_net_revenue"),
    )
