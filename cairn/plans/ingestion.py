"""Daily market ingestion: load every landed run's four feeds, in order, restartably.

Feeds of a run load in the order markets, sentiment, fx, global; a run stops at the first
feed without an accepted response, so that feed and the later ones are not loaded. The plan
of what loads is computed for all runs at once (joins and a per-run window over four rows),
then each feed's rows are written in one job per feed, partitioned by run.

Restart safety: raw tables are written with dynamic partition overwrite keyed by the run, so
re-writing a run replaces its own partition instead of appending a second copy, and the
loaded (run, feed) pairs are recorded after each feed's write so a restart skips them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.sources.payloads import FEEDS_IN_ORDER, INGESTERS, counted_responses, quarantine
from cairn.sources.schemas import RAW_TABLES

_LEDGER_SCHEMA = T.StructType([
    T.StructField("run_at", T.StringType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("rows_loaded", T.LongType(), False),
])


def ingestion_plan(payloads: DataFrame) -> DataFrame:
    """Per run and feed: whether it loads and how many rows it gives."""
    runs = payloads.select("run_at").distinct()
    feed_order = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(f).alias("feed"))
                           for i, f in enumerate(FEEDS_IN_ORDER)])
    grid = runs.select("run_at", F.explode(feed_order).alias("__f")).select("run_at", "__f.step", "__f.feed")

    accepted, rows = [], []
    for feed in FEEDS_IN_ORDER:
        _, ingest, classify = INGESTERS[feed]
        accepted.append(counted_responses(classify(payloads)).select("run_at", F.lit(feed).alias("feed")))
        rows.append(ingest(payloads).groupBy(F.col("ingested_at").alias("run_at")).agg(
            F.count(F.lit(1)).alias("__rows")).withColumn("feed", F.lit(feed)))
    accepted_df = accepted[0]
    for a in accepted[1:]:
        accepted_df = accepted_df.unionByName(a)
    rows_df = rows[0]
    for r in rows[1:]:
        rows_df = rows_df.unionByName(r)

    marked = (
        grid.join(accepted_df.withColumn("__ok", F.lit(True)), ["run_at", "feed"], "left")
        .join(rows_df, ["run_at", "feed"], "left")
    )
    first_gap = F.min(F.when(F.col("__ok").isNull(), F.col("step"))).over(Window.partitionBy("run_at"))
    loaded = F.col("step") < F.coalesce(first_gap, F.lit(len(FEEDS_IN_ORDER)))
    return marked.select(
        "run_at", "feed", loaded.alias("loaded"),
        F.when(loaded, F.coalesce("__rows", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_loaded"),
    )


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_LEDGER_SCHEMA).parquet(f"{root}/_loaded").distinct()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], _LEDGER_SCHEMA)
        raise


def load_feed(spark: SparkSession, payloads: DataFrame, feed: str, root: str,
              runs: DataFrame | None = None) -> DataFrame:
    """Append one feed's rows (of the given runs, default all) to its raw table under
    ``root`` and quarantine its rejected responses; returns the rows as stored.

    "Append" is a dynamic partition overwrite keyed by the run, so loading a run again
    replaces its own rows instead of adding a second copy.
    """
    table, ingest, classify = INGESTERS[feed]
    rows = ingest(payloads)
    if runs is not None:
        rows = rows.join(runs.withColumnRenamed("run_at", "ingested_at"), "ingested_at", "left_semi")
    (rows.select(*RAW_TABLES[table].fieldNames()).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ingested_at").parquet(f"{root}/{table}"))
    (quarantine(classify(payloads)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_at").parquet(f"{root}/_quarantine/{feed}"))
    return read_raw(spark, root, table)


def load_market_runs(spark: SparkSession, payloads: DataFrame, root: str) -> DataFrame:
    """Write the four raw tables under ``root`` from the landed payloads, skipping (run, feed)
    pairs already recorded as loaded, quarantine rejected responses, and return the plan.
    The four feeds write their own tables, so they load as concurrent jobs."""
    from cairn.plans.builds import run_concurrently

    plan = ingestion_plan(payloads).checkpoint()
    done = _ledger(spark, root)

    def load(feed: str) -> None:
        todo = plan.where((F.col("feed") == feed) & F.col("loaded")).select("run_at").join(
            done.where(F.col("feed") == feed).select("run_at"), "run_at", "left_anti")
        load_feed(spark, payloads, feed, root, todo)
        newly = plan.where(F.col("feed") == feed).join(todo, "run_at", "left_semi").select(
            "run_at", "rows_loaded")
        # recorded only after the feed's table write committed; each feed appends to its own
        # folder, so concurrent feeds never share an output path
        newly.write.mode("append").parquet(f"{root}/_loaded/feed={feed}")

    run_concurrently({feed: (lambda feed=feed: load(feed)) for feed in FEEDS_IN_ORDER})
    return plan


def read_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw table written by ``load_market_runs`` (run folders read back as text)."""
    schema = RAW_TABLES[table]
    try:
        return spark.read.schema(schema).parquet(f"{root}/{table}").select(*schema.fieldNames())
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
