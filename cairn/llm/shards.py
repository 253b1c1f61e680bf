"""Contiguous shards of nearly equal size in bytes.

The rows keep their order and their partitions. Each partition's total gives, as a prefix sum, the
byte at which the partition begins among all rows, and the cuts between shards lie at equal steps
of the grand total. Only partitions that hold a cut are looked at row by row, so no step sorts or
shuffles texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.storage import stored
from cairn.llm.words import without

# A monotonically increasing id holds the partition above these bits and the row's place in it below.
_PLACE_BITS = 33


def _before(column: str, *order: str) -> Column:
    """The sum of a column over all earlier rows."""
    return F.coalesce(F.sum(column).over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def balanced_shards(docs: DataFrame, shards: int, overhead: int = 16, text: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` contiguous shards that hold nearly the same bytes.

    Adds ``size``, the bytes of the text in UTF-8 (null: none) plus ``overhead``; ``shard``, from 0;
    and ``slot``, the row's place in its shard, from 0 without gaps. A row belongs to the shard in
    which its first byte falls, so a shard differs from its share by less than the largest row.
    Order and placement don't depend on values: rows with equal texts, repeated rows and null keys
    are rows like any other. With fewer rows than shards some shards stay empty, and an empty table
    gives none. Input columns of the three names are replaced. Write the result with
    ``partitionBy("shard")``, and each task writes to the few shards that its rows belong to.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead
    kept = without(docs, ["size", "shard", "slot"])
    row_id = F.monotonically_increasing_id()
    laid = stored(docs.select(
        F.struct(*[f"`{c}`" for c in kept.columns]).alias("row"), size.alias("size"),
        F.shiftright(row_id, _PLACE_BITS).alias("part"), row_id.bitwiseAND((1 << _PLACE_BITS) - 1).alias("place")), "rows")

    totals = laid.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    parts = totals.select("part", "bytes", _before("bytes", "part").alias("first_byte"), _before("rows", "part").alias("first_row"),
                          F.sum("bytes").over(Window.partitionBy()).alias("total"))

    def shard_at(byte: str) -> Column:
        return F.expr(f"cast(({byte}) * {shards} div total as int)")

    # One row for each partition, or a few where it holds cuts: small enough to send to every task.
    parts = parts.withColumn("shard", shard_at("first_byte")).withColumn("cut", shard_at("first_byte + bytes - 1") > F.col("shard"))
    earlier = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    begins = (laid.select("part", "place", "size").join(F.broadcast(parts.where("cut").drop("shard")), "part")
              .withColumn("at", F.col("first_byte") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
              .groupBy("part", "first_row", shard_at("at").alias("shard")).agg(F.min("place").alias("place")))
    pieces = parts.where("not cut").select("part", "first_row", "shard", F.lit(0).cast("long").alias("place")).unionByName(begins)
    shift = F.col("first_row") - F.min(F.col("first_row") + F.col("place")).over(Window.partitionBy("shard"))
    pieces = pieces.withColumn("shift", shift).groupBy("part").agg(F.collect_list(F.struct("place", "shard", "shift")).alias("pieces"))
    own = F.array_max(F.filter("pieces", lambda piece: piece["place"] <= F.col("place")))
    return (laid.join(F.broadcast(pieces), "part").withColumn("own", own)
            .select("row.*", "size", F.col("own.shard").alias("shard"), (F.col("place") + F.col("own.shift")).alias("slot")))
