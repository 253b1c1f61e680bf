"""Attach small context tables (a current rate, a market snapshot) to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COPIES = "__copies"


def attach_context(df: DataFrame, *contexts: DataFrame) -> DataFrame:
    """Pair every row of ``df`` with every row of each context table.

    A context with no rows empties the result and one with two rows doubles it, as a pairing
    must. A context is one load of a snapshot feed, whose rows are copies of each other: it is
    reduced to its different rows with their number of copies, so however often the load was
    repeated, only those few rows are broadcast, and result rows are repeated afterwards.
    """
    out = df
    for context in contexts:
        rows = context.groupBy(*context.columns).agg(F.count(F.lit(1)).cast("int").alias(_COPIES))
        paired = out.crossJoin(F.broadcast(rows))
        kept = [c for c in paired.columns if c != _COPIES]
        out = paired.select(*kept, F.explode(F.array_repeat(F.lit(1), F.col(_COPIES))).alias("__copy")).drop("__copy")
    return out
