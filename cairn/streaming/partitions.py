"""Partition-level upserts for micro-batch jobs, without a table format.

A stored table is partitioned by columns that a record never leaves: a time column (event
date, creation month) and a hash bucket of the record key. A micro-batch touches few
(time, bucket) partitions -- a late row touches one small bucket of an old day, not the whole
day -- and only those are read, merged with the batch and rewritten with dynamic partition
overwrite, so the cost of a batch grows with what it touches, not with the table.

Overwriting deletes a partition before its replacement moves in, so a stop in between loses what
the table held there. The stored rows of the touched partitions are therefore first copied to a
folder named after the batch; a replayed batch merges with that copy and never with a half-replaced
partition. Most of what a batch writes are new days, of which nothing is stored, so the copy is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

BUCKET = "key_bucket"


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """Stable hash bucket of a record key (NULL key parts hash like any value)."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _missing(exc: Exception) -> bool:
    text = str(exc)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if _missing(exc):
            return spark.createDataFrame([], schema)
        raise


def _partition_key(columns: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in columns])


def touched_values(df: DataFrame, columns: str | Sequence[str]) -> list[str]:
    """Keys of the partitions a batch touches; bounded by the time span of one batch times
    the bucket count."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return [r[0] for r in df.select(*cols).distinct().select(_partition_key(cols)).collect()]


def partitions_of(stored: DataFrame, columns: str | Sequence[str], keys: list[str]) -> DataFrame:
    """Rows of the stored partitions listed in ``keys``; the predicate uses partition columns
    only, so Spark prunes the other partitions before reading any file."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return stored.where(_partition_key(cols).isin(keys) if keys else F.lit(False))


def keep_stored(spark: SparkSession, target: str, schema: StructType, columns: str | Sequence[str], keys: list[str],
                kept: str) -> DataFrame:
    """Rows that the partitions in ``keys`` held before this batch, read from a copy in the folder
    ``kept``. If an earlier attempt at the batch has made the copy, the table isn't read again."""
    if read_table(spark, f"{kept}/complete", StructType().add("id", LongType())).isEmpty():
        partitions_of(read_table(spark, target, schema), columns, keys).write.mode("overwrite").parquet(f"{kept}/rows")
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{kept}/complete")
    return read_table(spark, f"{kept}/rows", schema)


def by_partition(spark: SparkSession, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bring the rows of each partition together, so that one task writes it as one file however many
    partitions a batch touches; the key buckets keep a single partition small enough for one task."""
    return rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *columns)


def replace_partitions(merged: DataFrame, target: str, columns: Sequence[str]) -> None:
    """Replace the partitions present in ``merged`` with its rows."""
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(target))
