"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str | Column], order_by: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of every group in ``order_by`` order, numbered 1..k in ``position``.

    ``row_number() <= k`` lets Spark apply a partial per-partition limit before the shuffle,
    so at most k rows per group and map task cross the network.
    """
    w = Window.partitionBy(*groups).orderBy(*order_by)
    return df.withColumn(position, F.row_number().over(w).cast("long")).where(F.col(position) <= k)
