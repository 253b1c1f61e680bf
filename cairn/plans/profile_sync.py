"""Daily batches of new and changed user profiles for tools that the warehouse feeds.

A batch holds the whole profile of every user with new events on that day. A run carries on from the
stored profiles and reads only the events loaded since. Whether one of these is new or repeats an
earlier delivery is told by the stored keys of events that happened in the same span of days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.events import clean_event_name
from cairn.functions.time import utc_date
from cairn.sources.sinks import current_version, publish_many, read_batches, read_published, write_batch, write_version

_KEY = ["user_id", "event_name_clean", "timestamp"]
_SEEN = "user_id string, event_name_clean string, timestamp timestamp, sync_day date, event_day date"
_BATCH = ("sync_day date, user_id string, change string, first_seen_at timestamp, last_seen_at timestamp, "
          "events bigint, card_taps bigint, purchases bigint")
_TOTALS = ["events", "card_taps", "purchases"]


def _new_events(spark: SparkSession, loaded: DataFrame, root: str) -> DataFrame:
    """Each event of some loads once, with the day it was first loaded, without those seen before."""
    events = (loaded.groupBy("user_id", clean_event_name("event_name").alias("event_name_clean"), "timestamp")
              .agg(F.min(utc_date("_ingested_at")).alias("sync_day")).withColumn("event_day", utc_date("timestamp")))
    span = loaded.agg(F.min(utc_date("timestamp")).alias("least"), F.max(utc_date("timestamp")).alias("most")).first()
    seen = read_batches(spark, root, "synced_events", _SEEN).where(
        F.col("event_day").isNull() | F.col("event_day").between(F.lit(span["least"]), F.lit(span["most"])))
    seen = seen.select(*[F.col(c).alias(f"seen_{c}") for c in _KEY])
    same = [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in _KEY]
    return events.join(seen, same, "left_anti")


def sync_profiles(spark: SparkSession, track_events: DataFrame, root: str, through: dt.date | None = None) -> None:
    """Write the batches of all days since the last run, up to ``through`` (by default the last day
    with loads). Sync a day once its loads are complete: later loads of the same day are not read.

    Batches, profiles and event keys are published in one step, so a run that stops halfway is simply
    repeated, and days that have been synced never change.
    """
    synced = read_published(spark, root, "synced_through").first()["day"] if current_version(spark, root, "synced_through") else None
    loaded = track_events.where(F.col("user_id").isNotNull())
    if synced is not None:
        loaded = loaded.where(F.col("_ingested_at") >= F.lit(synced + dt.timedelta(days=1)).cast("timestamp"))
    if through is not None:
        loaded = loaded.where(F.col("_ingested_at") < F.lit(through + dt.timedelta(days=1)).cast("timestamp"))
    last = loaded.agg(F.max(utc_date("_ingested_at")).alias("day"))
    if last.first()["day"] is None:
        return
    events = write_batch(_new_events(spark, loaded, root).repartitionByRange("event_day"), root, "synced_events")
    changes = spark.read.schema(_SEEN).parquet(events[2]).groupBy("user_id", "sync_day").agg(
        F.min("timestamp").alias("first_seen_at"), F.max("timestamp").alias("last_seen_at"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name_clean") == "nfc_tap").alias("card_taps"), F.count_if(F.col("event_name_clean") == "purchase").alias("purchases"))
    if current_version(spark, root, "profiles"):
        # the stored profile comes before the user's new days
        changes = changes.unionByName(read_published(spark, root, "profiles").withColumn("sync_day", F.lit(None).cast("date")))
    by_day = Window.partitionBy("user_id").orderBy(F.col("sync_day").asc_nulls_first())
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    profiles = changes.select(
        "sync_day", "user_id", F.when(F.row_number().over(by_day) == 1, "insert").otherwise("update").alias("change"),
        F.min("first_seen_at").over(so_far).alias("first_seen_at"), F.max("last_seen_at").over(so_far).alias("last_seen_at"),
        *[F.sum(c).over(so_far).alias(c) for c in _TOTALS], F.lead("user_id").over(by_day).isNull().alias("newest"))
    batch = write_batch(profiles.where("sync_day is not null").drop("newest"), root, "profile_batches")
    state = write_version(profiles.where("newest").drop("newest", "sync_day", "change"), root, "profiles")
    publish_many(spark, root, [events, batch, ("profiles", *state), ("synced_through", *write_version(last, root, "synced_through"))])


def profile_batches(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The stored batches, or that of one day, however often it is asked for."""
    batches = read_batches(spark, root, "profile_batches", _BATCH)
    return batches if day is None else batches.where(F.col("sync_day") == F.lit(day))
