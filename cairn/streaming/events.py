"""Streaming event jobs: the incrementally staged event table and hourly event counts.

Both read tracked events as a stream of landed load files. State lives in the stream's
checkpoint and in stored tables under a state folder, so a stopped job resumes where its last
committed micro-batch ended, and replaying a batch writes the same partitions again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cairn.functions.events import clean_event_name, unified_user_id
from cairn.functions.time import hour_start
from cairn.operators.dedup import top_row_per_key
from cairn.plans.product import EVENT_KEY, STG_EVENTS_COLUMNS, extract_properties, resolve_events
from cairn.streaming.partitions import BUCKET, by_partition, keep_stored, key_bucket, read_table, replace_partitions, touched_values

EVENT_DATE = "event_date"
KEY_BUCKETS = 4  # hash buckets per event day; raise with the table size to keep partitions small
STAGED_PARTITIONS = [EVENT_DATE, BUCKET]

_STAGED_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType() if c in ("timestamp", "_ingested_at")
                   else T.DoubleType() if c == "revenue" else T.StringType()) for c in STG_EVENTS_COLUMNS]
    + [T.StructField(EVENT_DATE, T.DateType()), T.StructField(BUCKET, T.IntegerType())]
)


# ---- incrementally staged events --------------------------------------------------------------

def merge_staged_batch(spark: SparkSession, batch: DataFrame, target: str, state: str, batch_id: int,
                       buckets: int = KEY_BUCKETS) -> None:
    """Upsert one micro-batch of raw events into the staged table: per key the row with the
    smallest event_id wins, whether it arrived earlier or now."""
    new = extract_properties(resolve_events(batch)).select(*STG_EVENTS_COLUMNS).withColumns({
        EVENT_DATE: F.to_date("timestamp"), BUCKET: key_bucket(["unified_user_id", "event_name_clean"], buckets)})
    touched = touched_values(new, STAGED_PARTITIONS)
    if not touched:
        return
    stored = keep_stored(spark, target, _STAGED_SCHEMA, STAGED_PARTITIONS, touched, f"{state}/staging/batch={batch_id}")
    # The partition columns follow from the key, so the rows of a key meet where their partition is written.
    together = by_partition(spark, stored.unionByName(new), STAGED_PARTITIONS)
    merged = top_row_per_key(together, [*STAGED_PARTITIONS, *EVENT_KEY], [F.col("event_id").asc()])
    replace_partitions(merged, target, STAGED_PARTITIONS)


def stage_events_stream(spark: SparkSession, events: DataFrame, target: str, state: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the incremental staging of a streaming DataFrame of raw tracked events."""
    writer = events.writeStream.foreachBatch(
        lambda batch, batch_id: merge_staged_batch(spark, batch, target, state, batch_id)
    ).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_staged_events(spark: SparkSession, target: str) -> DataFrame:
    return read_table(spark, target, _STAGED_SCHEMA).select(*STG_EVENTS_COLUMNS)


# ---- hourly counts ---------------------------------------------------------------------------

LATENESS = "25 hours"  # a row counts when it loads at most one day after its hour closes
WINDOW_MONTH = "window_month"

_CONTRIB_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("event_name_clean", T.StringType()),
    T.StructField("who", T.StringType()), T.StructField("event_id", T.StringType()),
    T.StructField("reopens", T.BooleanType()), T.StructField(WINDOW_MONTH, T.DateType()), T.StructField("batch_id", T.LongType()),
])
_PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("closed_through", T.TimestampType()),
])
COUNT_COLUMNS = ["window_start", "event_name_clean", "events", "users"]
_EMITTED_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("event_name_clean", T.StringType()),
    T.StructField("events", T.LongType()), T.StructField("users", T.LongType()),
])


def hourly_counting_input(events: DataFrame) -> DataFrame:
    """Timed events with their hour, clean name and actor; rows loaded too late for their hour
    are dropped by the lateness rule, a deterministic filter that does not depend on the
    order in which loads arrive."""
    timed = events.where(F.col("timestamp").isNotNull()).select(
        "event_id", "_ingested_at", hour_start("timestamp").alias("window_start"),
        clean_event_name("event_name").alias("event_name_clean"), unified_user_id().alias("who"),
    )
    return timed.where(F.col("_ingested_at") <= F.col("window_start") + F.expr(f"INTERVAL {LATENESS}"))


def _window_counts(contributions: DataFrame) -> DataFrame:
    """Events and distinct actors per hour and name, over every batch's contribution. Copies of an
    event have one event_id and may come with different batches; they count once."""
    return contributions.dropDuplicates(["event_id"]).groupBy("window_start", "event_name_clean").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("who").alias("users"))


def _closes_at() -> Column:
    return F.col("window_start") + F.expr(f"INTERVAL {LATENESS}")


def _month_of(time: Column | str) -> Column:
    return F.trunc(F.to_date(time), "month")


def _from_month_of(closed_through: dt.datetime) -> Column:
    """Months that can hold hours closing at or after ``closed_through``; prunes stored partitions."""
    return F.col(WINDOW_MONTH) >= _month_of(F.lit(closed_through) - F.expr(f"INTERVAL {LATENESS}"))


def _closes(lo: dt.datetime | None, hi: dt.datetime) -> Column:
    cond = (_closes_at() < F.lit(hi)) & (F.col(WINDOW_MONTH) <= _month_of(F.lit(hi)))
    return cond if lo is None else cond & (_closes_at() >= F.lit(lo)) & _from_month_of(lo)


def _closed_through(progress: DataFrame) -> dt.datetime | None:
    return progress.agg(F.max("closed_through")).collect()[0][0]


def count_hourly_batch(spark: SparkSession, batch: DataFrame, state: str, batch_id: int) -> None:
    """Record one micro-batch's events with their hour, name and actor under its batch id, then
    emit the hours that closed with this batch: those whose lateness deadline passed. An event that
    comes after its hour was emitted is marked, so that the final counts include it."""
    lo = _closed_through(read_table(spark, f"{state}/progress", _PROGRESS_SCHEMA).where(F.col("batch_id") < batch_id))
    seen = Observation()
    contrib = batch.observe(seen, F.max("_ingested_at").alias("newest")).select(
        "window_start", "event_name_clean", "who", "event_id",
        (F.lit(False) if lo is None else _closes_at() < F.lit(lo)).alias("reopens"),
        _month_of("window_start").alias(WINDOW_MONTH), F.lit(batch_id).cast("long").alias("batch_id"))
    # Partitions (month, batch) belong to this batch alone, so a replay rewrites only its own.
    (contrib.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(WINDOW_MONTH, "batch_id")
     .parquet(f"{state}/contributions"))
    hi = max((v for v in (seen.get["newest"], lo) if v is not None), default=None)
    if hi is None:
        return
    stored = read_table(spark, f"{state}/contributions", _CONTRIB_SCHEMA)
    closing = _window_counts(stored.where(_closes(lo, hi)))
    (closing.withColumn("emitted_by", F.lit(batch_id).cast("long")).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("emitted_by").parquet(f"{state}/emitted"))
    spark.createDataFrame([(batch_id, hi)], _PROGRESS_SCHEMA).write.mode("append").parquet(f"{state}/progress")


def hourly_counts_stream(spark: SparkSession, events: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    writer = hourly_counting_input(events).writeStream.foreachBatch(
        lambda batch, batch_id: count_hourly_batch(spark, batch, state, batch_id)
    ).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def finalize_hourly_counts(spark: SparkSession, state: str) -> DataFrame:
    """After all input: the final counts of every hour, stored as the final table.

    Emitted hours are final unless events came for them later, which only loads out of order bring.
    The months of such hours, and those with hours that no load has closed, are counted anew."""
    stored = read_table(spark, f"{state}/contributions", _CONTRIB_SCHEMA)
    emitted = read_table(spark, f"{state}/emitted", _EMITTED_SCHEMA).withColumn(WINDOW_MONTH, _month_of("window_start"))
    closed_through = _closed_through(read_table(spark, f"{state}/progress", _PROGRESS_SCHEMA))
    # without a mark, an event was recorded before late ones were marked
    reopened = stored.where("reopens or reopens is null").select(WINDOW_MONTH).distinct().collect()
    anew = F.col(WINDOW_MONTH).isin([r[0] for r in reopened])
    if closed_through is not None:
        anew = anew | _from_month_of(closed_through)
    (emitted.where(~anew).select(*COUNT_COLUMNS).unionByName(_window_counts(stored.where(anew)))
     .write.mode("overwrite").parquet(f"{state}/final"))
    return spark.read.parquet(f"{state}/final").select(*COUNT_COLUMNS)
