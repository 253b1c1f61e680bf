"""Connected components of an undirected graph held as an edge DataFrame.

Alternating stars: the large-star step links every neighbour above a node to the smallest node
next to it, the small-star step does the same for the node and its neighbours below. Both keep
components as they are and move edges towards the smallest node, until each component is one
star around it. Roots are relabelled too, so long chains halve and the number of rounds grows
with the logarithm of the component size.

Every round is written to the shared folder and read back, so that a lost executor costs one round
at most and the optimizer's size estimates start anew. Rounds end when the edges no longer
change; only a count and a checksum come back to the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cairn.session import new_run_folder


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    below = edges.join(smallest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return below.unionByName(smallest.withColumnRenamed("m", "b"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return ``(node, component)`` for every node that has an edge to another one; ``component``
    is the smallest node of its component. Edges with a null end are ignored."""
    spark = edges.sparkSession
    folder = new_run_folder(spark, "components")
    ends = F.col(src), F.col(dst)
    current = edges.where(ends[0] != ends[1]).select(F.greatest(*ends).alias("a"), F.least(*ends).alias("b")).distinct()
    before, rounds = None, 0
    while True:
        seen = Observation(f"edges_{uuid.uuid4().hex[:8]}")
        path = f"{folder}/round-{rounds}"
        current.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("sum")).write.parquet(path)
        current = spark.read.schema(current.schema).parquet(path)
        now = (seen.get["n"], seen.get["sum"])
        if now == before or now[0] == 0:
            break
        before, rounds = now, rounds + 1
        current = _small_star(_large_star(current).distinct()).distinct()
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
