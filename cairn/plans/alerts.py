"""Flag days on which a dashboard figure jumps far from its recent level."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.plans import commerce, market, product

COMPARED_DAYS = 28
LEAST_DAYS = 7
ALERT_DEVIATIONS = 5


def _metric(daily: DataFrame, name: Column | str, day: str, value: str) -> DataFrame:
    return daily.select((F.lit(name) if isinstance(name, str) else name).alias("metric"), F.col(day).alias("day"), F.col(value).cast("double").alias("value"))


def daily_metrics(staged_events: DataFrame, ledger: DataFrame, global_snapshots: DataFrame, fx_quotes: DataFrame,
                  sentiment_readings: DataFrame) -> DataFrame:
    """The dashboard's daily figures as (metric, day, value)."""
    return reduce(DataFrame.unionByName, [
        _metric(product.daily_active_users(staged_events), "active_users", "day", "active_users"),
        _metric(product.card_tap_daily(staged_events), "card_taps", "day", "taps"),
        _metric(commerce.revenue_daily_by_line(ledger).fillna(0.0, ["net_revenue"]), F.concat(F.lit("revenue_"), "business_line"), "day", "net_revenue"),
        _metric(market.market_dominance_daily(global_snapshots), "total_market_cap_usd", "run_day", "close_total_market_cap_usd"),
        _metric(market.fx_daily_rates(fx_quotes).where(F.col("target_currency").isin(market.REQUESTED_CURRENCIES)),
                F.concat(F.lit("usd_to_"), F.lower("target_currency")), "rate_date", "exchange_rate"),
        _metric(market.sentiment_daily_series(sentiment_readings), "fear_greed_value", "sentiment_date", "fear_greed_value"),
    ])


def _median(values: Column) -> Column:
    """The middle of an array of numbers, the mean of the middle two if their number is even."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def daily_metric_alerts(metrics: DataFrame, days: int = COMPARED_DAYS, least: int = LEAST_DAYS, deviations: float = ALERT_DEVIATIONS) -> DataFrame:
    """Compare each value with the median of the metric's latest ``days`` earlier ones.

    A value is an alert when it is more than ``deviations`` times their typical deviation away from it.
    With fewer than ``least`` earlier values there is nothing to compare with and no alert.
    """
    finite = metrics.where("day is not null and abs(value) < double('infinity')")
    by_day = Window.partitionBy("metric").orderBy("day")
    recent = F.collect_list("value").over(by_day.rowsBetween(-days, -1))
    expected = F.when(F.size("__recent") >= least, _median(F.col("__recent")))
    typical = F.when(F.col("expected").isNotNull(), _median(F.transform("__recent", lambda v: F.abs(v - F.col("expected")))))
    alert = F.abs(F.col("value") - F.col("expected")) > deviations * F.col("typical_deviation")
    compared = finite.withColumn("__recent", recent).withColumn("__previous", F.lag("day").over(by_day))
    return compared.withColumn("expected", expected).withColumn("typical_deviation", typical).select(
        "metric", "day", "value", "expected", "typical_deviation", F.coalesce(alert, F.lit(False)).alias("is_alert"),
        F.date_diff("day", "__previous").cast("long").alias("days_since_previous"))
