"""Running totals that stay parallel at any size.

A cumulative window with no partition (or with only a few groups) runs in one task. Instead:

1. range-partition the rows on the ordering columns, so each slice holds one contiguous,
   balanced stretch of the order (a hot instant is split by the tie-breaker column), and
   checkpoint the sliced rows once: range bounds come from sampling, so every later step
   must read the same slicing rather than recompute it (this also cuts the lineage);
2. sum each slice per group: a table of slices x groups, small by construction;
3. prefix-sum those slice totals to get the offset each slice starts from;
4. run the cumulative window inside each slice and add its offset.

Values are summed as exact decimals so the result does not depend on how rows are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.session import ensure_checkpoint_dir

_SLICE = "__slice"


def _plus(local: Column, offset: Column) -> Column:
    # SQL SUM semantics: NULL until the first non-NULL value, NULLs add nothing.
    return F.when(local.isNull() & offset.isNull(), F.lit(None)).otherwise(
        F.coalesce(local, F.lit(0)) + F.coalesce(offset, F.lit(0))
    )


def running_totals(
    df: DataFrame,
    value: str,
    order_by: Sequence[str],
    outputs: dict[str, Sequence[str]],
    slices: int | None = None,
    exact_type: str = "decimal(18,2)",
) -> DataFrame:
    """Add one cumulative-sum column per entry of ``outputs`` (name -> grouping columns; an
    empty grouping means over all rows), ordered by ``order_by`` ascending with NULLs first
    and a ROWS frame (this row and all before it)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    exact = F.col(value).cast(exact_type)
    ordering = [F.col(c).asc_nulls_first() for c in order_by]

    sliced = (
        df.withColumn("__v", exact)
        .repartitionByRange(n, *ordering)
        .withColumn(_SLICE, F.spark_partition_id())
        .checkpoint()
    )

    # clustered by slice, so every window below reuses one shuffle
    out = sliced.repartition(_SLICE)
    for name, groups in outputs.items():
        groups = list(groups)
        totals = sliced.groupBy(_SLICE, *groups).agg(F.sum("__v").alias("__slice_sum"))
        before = Window.partitionBy(*groups).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(_SLICE, *groups, F.sum("__slice_sum").over(before).alias("__offset"))
        out = out.join(offsets, [_SLICE, *groups], "left")
        local = F.sum("__v").over(
            Window.partitionBy(_SLICE, *groups).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
        )
        out = out.withColumn(name, _plus(local, F.col("__offset")).cast("double")).drop("__offset")
    return out.drop("__v", _SLICE)
