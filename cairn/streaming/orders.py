"""Merge order-log batches into a stored current-state order table.

Each micro-batch of order versions is applied in load order: a version inserts a new order
or replaces the stored one only when its updated_at instant is greater, so a late batch with
an older version changes nothing and the result does not depend on how loads are grouped
into batches. The stored table is partitioned by the order's creation month, which a version
never changes, so a batch rewrites only the months its orders were created in. After each
batch a progress row records the last applied load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cairn.functions.time import instant
from cairn.operators.dedup import top_row_per_key
from cairn.sources.schemas import SHOP_ORDERS
from cairn.streaming.partitions import BUCKET, by_partition, keep_stored, key_bucket, read_table, replace_partitions, touched_values

CREATED_MONTH = "created_month"
ORDER_BUCKETS = 4  # hash buckets per creation month; raise with the table size
STORED_PARTITIONS = [CREATED_MONTH, BUCKET]
_STORED = T.StructType(SHOP_ORDERS.fields + [T.StructField(CREATED_MONTH, T.DateType()),
                                             T.StructField(BUCKET, T.IntegerType())])
_COLUMNS = SHOP_ORDERS.fieldNames()


def merge_order_batch(spark: SparkSession, batch: DataFrame, target: str, state: str, batch_id: int,
                      buckets: int = ORDER_BUCKETS) -> None:
    versions = batch.select(*_COLUMNS).withColumns({
        CREATED_MONTH: F.trunc(F.to_date(instant("created_at")), "month"),
        BUCKET: key_bucket(["order_id"], buckets), "__new": F.lit(1)})
    versions = versions.persist()
    try:
        touched = touched_values(versions, STORED_PARTITIONS)
        if not touched:
            return
        stored = keep_stored(spark, target, _STORED, STORED_PARTITIONS, touched, f"{state}/staging/batch={batch_id}")
        merged = top_row_per_key(
            stored.withColumn("__new", F.lit(0)).unionByName(versions), ["order_id"],
            # newest instant wins; on an equal instant the stored row stays
            [instant("updated_at").desc_nulls_last(), F.col("__new").asc()],
        ).drop("__new")
        replace_partitions(by_partition(spark, merged, STORED_PARTITIONS), target, STORED_PARTITIONS)
        progress = versions.agg(F.max("_ingested_at").alias("last_applied_ingested_at")).select(
            F.lit(batch_id).cast("long").alias("batch_id"), "last_applied_ingested_at",
            F.current_timestamp().alias("committed_at"))
        progress.write.mode("append").parquet(f"{state}/progress")
    finally:
        versions.unpersist()


def merge_order_stream(spark: SparkSession, orders: DataFrame, target: str, state: str,
                       available_now: bool = True) -> StreamingQuery:
    writer = orders.writeStream.foreachBatch(
        lambda batch, batch_id: merge_order_batch(spark, batch, target, state, batch_id)
    ).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current_orders(spark: SparkSession, target: str) -> DataFrame:
    return read_table(spark, target, _STORED).select(*_COLUMNS)
