"""One revenue figure: each payment counted once, and every currency converted to dollars.

The shop's orders and the card processor's charges can record the same payment. A charge that is the
best match of an order is left out, since the order stays in the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.time import utc_date
from cairn.plans import commerce, market
from cairn.sources.sinks import read_published, replace_table


def rates_by_day(days: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """The rate that holds for each ``currency`` and ``day``: the latest one up to that day, else the
    first after it. Rates that can't be used are skipped. The calendar bounds the rows of a currency."""
    rates = daily_rates.select(
        F.col("target_currency").alias("currency"), F.col("rate_date").alias("day"), market.usable_rate("exchange_rate").alias("rate"),
    ).where("rate is not null")
    by_day = Window.partitionBy("currency").orderBy("day")
    every = days.distinct().withColumn("wanted", F.lit(True)).join(rates, ["currency", "day"], "full")
    latest = F.last("rate", ignorenulls=True).over(by_day)
    following = F.first("rate", ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    return every.select("currency", "day", "wanted", F.coalesce(latest, following).alias("rate")).where("wanted and rate is not null").drop("wanted")


def dollar_ledger(orders: DataFrame, charges: DataFrame, matches: DataFrame, daily_rates: DataFrame) -> DataFrame:
    """Every ledger transaction with the ``rate`` used, its ``revenue_usd``, and whether it was
    ``counted``, ``double_counted`` or ``unconverted``.

    ``matches`` are those of orders with charges of the same log as ``charges``.
    """
    repeated = matches.where("is_best").select(F.col("charge_id").alias("transaction_id"), F.lit(True).alias("__repeated"))
    rows = commerce.ledger_rows(
        commerce.conform_orders(orders, ["currency"]).withColumn("__repeated", F.lit(False)),
        commerce.conform_charges(charges, ["currency"]).join(repeated, "transaction_id", "left"))
    dated = rows.withColumn("currency", F.upper("currency")).withColumn("day", utc_date("transaction_at"))
    foreign = dated.where(F.col("currency").isin(market.REQUESTED_CURRENCIES) & F.col("day").isNotNull())
    priced = dated.join(rates_by_day(foreign.select("currency", "day"), daily_rates), ["currency", "day"], "left")
    rate = F.when(F.col("currency") == "USD", 1.0).otherwise(F.col("rate"))
    treatment = F.when(F.col("__repeated"), "double_counted").when(rate.isNull(), "unconverted").otherwise("counted")
    return priced.select(
        "revenue_month", "business_line", "transaction_id", "transaction_at", "currency", "net_revenue", rate.alias("rate"),
        treatment.alias("treatment"), F.when(treatment == "counted", F.col("net_revenue") / rate).alias("revenue_usd"))


def consolidated_revenue_usd(spark: SparkSession, ledger: DataFrame, root: str) -> DataFrame:
    """Publish the converted ledger as ``dollar_ledger`` under ``root`` and sum it by month and business line."""
    replace_table(ledger, root, "dollar_ledger")
    return read_published(spark, root, "dollar_ledger").groupBy("revenue_month", "business_line").agg(
        *[F.count_if(F.col("treatment") == of).alias(name)
          for name, of in (("transactions", "counted"), ("double_counted", "double_counted"), ("unconverted", "unconverted"))],
        F.coalesce(F.sum("revenue_usd"), F.lit(0.0)).alias("revenue_usd"))
