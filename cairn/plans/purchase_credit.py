"""Credit purchases to the taps and views that came before them.

A busy account can have many thousand touches before each of many purchases, so the two are never
paired. What a purchase needs to know of its touches follows from their state at two instants, the
start and the end of the time that counts: how many there were before, and which is the next or last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.time import month_start
from cairn.operators.slices import tallies_at

TOUCHES = ["nfc_tap", "profile_view", "page_viewed"]
CREDIT_HOURS = 720
# A user's days are worked through in one task, so they may not be as many as their hours.
SLICE_SECONDS = 24 * 3600


def purchase_attribution_monthly(staged: DataFrame, hours: int = CREDIT_HOURS) -> DataFrame:
    """Revenue by month and kind of touch: credited to the first touch, the last, and shared by all.

    Touches count up to ``hours`` before a purchase of the same user, and not at its own instant.
    Purchases without any are credited to ``none``.
    """
    timed = staged.where("unified_user_id is not null and timestamp is not null")
    touches = timed.where(F.col("event_name_clean").isin(TOUCHES)).select("unified_user_id", "timestamp", "event_id", "event_name_clean")
    bought = timed.where("event_name_clean = 'purchase' and revenue > 0 and revenue < double('infinity')")
    # a user has one staged purchase at an instant, so the instant names it
    instants = F.array(F.struct(F.lit(False).alias("is_end"), (F.col("timestamp") - F.expr(f"interval {hours} hours")).alias("at")),
                       F.struct(F.lit(True).alias("is_end"), F.col("timestamp").alias("at")))
    probes = bought.select("unified_user_id", F.col("timestamp").alias("bought_at"), "revenue", F.inline(instants))
    seen = tallies_at(probes.withColumnRenamed("at", "timestamp"), touches, "unified_user_id", "timestamp", "event_id", "event_name_clean",
                      TOUCHES, SLICE_SECONDS)

    def within(name: str):
        return F.sum(F.when(F.col("is_end"), F.col(f"before.{name}")).otherwise(-F.col(f"before.{name}")))

    purchases = seen.groupBy("unified_user_id", "bought_at", "revenue").agg(
        *[within(name).alias(name) for name in TOUCHES],
        F.max(F.when(~F.col("is_end"), F.col("next.event_name_clean"))).alias("first"),
        F.max(F.when(F.col("is_end"), F.col("last.event_name_clean"))).alias("last"),
    ).withColumn("all", sum((F.col(name) for name in TOUCHES), F.lit(0)))

    def credit(name: str):
        return F.struct(F.lit(name).alias("touch"), F.col(name).alias("n"), (F.col("first") == name).alias("is_first"),
                        (F.col("last") == name).alias("is_last"), (F.col(name) / F.col("all")).alias("share"))

    none = F.struct(F.lit("none").alias("touch"), F.lit(1).cast("long").alias("n"), F.lit(True).alias("is_first"),
                    F.lit(True).alias("is_last"), F.lit(1.0).alias("share"))
    credits = F.when(F.col("all") == 0, F.array(none)).otherwise(F.array(*map(credit, TOUCHES)))
    credited = purchases.select(month_start("bought_at").alias("month"), "revenue", F.inline(credits)).where("n > 0")
    return credited.groupBy("month", "touch").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.when(F.col("is_first"), F.col("revenue")).otherwise(0.0)).alias("first_touch_revenue"),
        F.sum(F.when(F.col("is_last"), F.col("revenue")).otherwise(0.0)).alias("last_touch_revenue"),
        F.sum(F.col("revenue") * F.col("share")).alias("shared_revenue"))
