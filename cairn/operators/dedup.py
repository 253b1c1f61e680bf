"""Row selection per key: latest version, first occurrence, latest load of a snapshot table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__row_in_key"


def top_row_per_key(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the first row in ``order_by`` order.

    Written as ``row_number() == 1`` over a key window so Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task forwards at most one row per key,
    which also keeps a hot key from flooding a single reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: Column | str) -> DataFrame:
    """The latest version of every key (greatest ``version``)."""
    v = F.col(version) if isinstance(version, str) else version
    return top_row_per_key(df, keys, [v.desc_nulls_last()])


def latest_load(df: DataFrame, stamp: str = "ingested_at") -> DataFrame:
    """Rows of the table's most recent load: those with the greatest load stamp.

    The stamp is ISO text whose text order is time order. The maximum is a scalar subquery,
    so the filter stays inside one plan and nothing is collected to the driver.
    """
    newest = df.select(F.max(stamp)).scalar()
    return df.where(F.col(stamp) == newest)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return df.dropDuplicates()
