"""Exact similarity join of documents on their word shingles, under several token orders.

Two sets with a Jaccard similarity of at least the threshold must share one of the first few
tokens of any order of all tokens. The first order gives candidate pairs, by a join on those
prefix tokens; a pair goes on to verification only if its prefixes meet under every other order
too. Each order puts the most frequent tokens last, so that passages which many documents share
don't make pairs of them. Counting all shingles would cost more than the join, so only a fixed
part of them is counted, a little more than prefixes hold, and the first order starts with that
part. Within it, shingles of rare words come before those of frequent words, which unrelated
documents share by chance.

Pairs inside a group of near copies are not all listed. Documents with equal sets are one node.
Each prefix token first links its documents to one of them, the hub. After that, only pairs that
are still in different components remain to be looked at.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.runs import RAREST, is_counted, repeated_runs, word_rarity
from cairn.llm.storage import stored
from cairn.llm.words import Words, annotate, lists, mix
from cairn.operators.graph import connected_components

ORDERS = 3
_TOP = np.uint64(1 << 63)
_UNCOUNTED = np.uint64(1 << 62)
_RARITY_BITS = 5


class _Order:
    """The first order of all shingles of ``size`` words: frequent ones last, those that were not
    counted before them, and the others first; then by how rare their words are."""

    def __init__(self, docs: DataFrame, size: int, percent: int):
        self.size, self.counted = size, min(128, (100 - percent) * 2)
        self.frequent, self.rarity = repeated_runs(docs, size, True, self.counted), word_rarity(docs, lower=True)

    def tokens(self, hashes: np.ndarray, at: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Numbers that sort in this order, for the runs that start at the given words."""
        rarity = self.rarity[(hashes >> np.uint64(48)).astype(np.int64)].astype(np.uint64)
        total = sum(rarity[at + k] for k in range(self.size))
        common = (np.uint64(RAREST * self.size) - total) * np.uint64((1 << _RARITY_BITS) - 1) // np.uint64(RAREST * self.size)
        return (np.where(self.frequent.holds(runs), _TOP, np.uint64(0))
                | np.where(is_counted(runs, self.counted), np.uint64(0), _UNCOUNTED)
                | (common << np.uint64(62 - _RARITY_BITS)) | (runs >> np.uint64(2 + _RARITY_BITS)))


def _sort_in_texts(tokens: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the tokens of each text and drop repeats; texts keep their order."""
    order = np.argsort(tokens, kind="stable")
    small = of.astype(np.uint16) if len(of) and of.max() < 1 << 16 else of
    order = order[np.argsort(small[order], kind="stable")]
    tokens, of = tokens[order], of[order]
    first = np.ones(len(tokens), bool)
    first[1:] = (tokens[1:] != tokens[:-1]) | (of[1:] != of[:-1])
    return tokens[first], of[first]


def _token_sets(texts: pa.Array, order: _Order) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in the first order, and the text of each."""
    words = Words(texts, lower=True)
    hashes = words.hashes()
    at, runs = words.runs(hashes, order.size)
    of, tokens = [words.text[at]], [order.tokens(hashes, at, runs)]
    for n in range(1, order.size):
        short = np.flatnonzero(words.counts == n)
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = mix(whole ^ hashes[words.first[short] + k])
        of.append(short)
        tokens.append(whole >> np.uint64(1))
    return _sort_in_texts(np.concatenate(tokens), np.concatenate(of))


def _signatures(tokens: np.ndarray, of: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The size of each set and a hash that only equal sets share."""
    first = np.searchsorted(of, np.arange(texts + 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens ^ np.uint64(0x5DEECE66D)))))
    counts = np.diff(first)
    return counts, mix((sums[first[1:]] - sums[first[:-1]]) ^ mix(counts.astype(np.uint64)))


def _prefixes(tokens: np.ndarray, of: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens stand in the prefix of their sorted set, and how many each set has there."""
    sizes = np.where(counts > 0, counts - (percent * counts + 99) // 100 + 1, 0)
    nth = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.flatnonzero(nth < sizes[of]), sizes


def _sketch(texts: pa.Array, order: _Order, percent: int) -> list[pa.Array]:
    tokens, of = _token_sets(texts, order)
    counts, signatures = _signatures(tokens, of, len(texts))
    at, sizes = _prefixes(tokens, of, counts, percent)
    columns = [pa.array(counts), pa.array(signatures.view(np.int64)), lists(sizes, pa.array(tokens[at].view(np.int64)))]
    for k in range(1, ORDERS):
        other = (mix(tokens ^ np.uint64(k)) >> np.uint64(1)) | (tokens & _TOP)
        other, _ = _sort_in_texts(other, of)
        columns.append(lists(sizes, pa.array((other[at] >> np.uint64(20)).astype(np.uint32).view(np.int32))))
    return columns


def _sets(texts: pa.Array, order: _Order) -> list[pa.Array]:
    tokens, of = _token_sets(texts, order)
    counts, signatures = _signatures(tokens, of, len(texts))
    ends = np.cumsum(counts)
    packed = [tokens[a:b].tobytes() for a, b in zip(ends - counts, ends, strict=True)]
    return [pa.array(signatures.view(np.int64)), pa.array(packed, pa.binary())]


def _shared_tokens(batches):
    """How many tokens the two sets of each pair have in common."""
    for batch in batches:
        shared = [len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                  for a, b in zip(batch.column("a_set").to_pylist(), batch.column("b_set").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(shared, pa.int64())], ["a", "b", "a_n", "b_n", "shared"])


def _possible(a: str, b: str, percent: int) -> Column:
    """Whether two sets whose first common token stands at the given places can be similar enough."""
    a_n, b_n = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(a_n - F.col(f"{a}.at"), b_n - F.col(f"{b}.at"))
    return ((F.least(a_n, b_n) * 100 >= F.greatest(a_n, b_n) * percent)
            & (rest * (100 + percent) >= (a_n + b_n) * percent))


class _Join:
    def __init__(self, docs: DataFrame, size: int, percent: int, key: str, text: str):
        self.docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
        self.percent = percent
        self.order = docs.sparkSession.sparkContext.broadcast(_Order(self.docs, size, percent))
        filters = "".join(f", filter{k} array<int>" for k in range(1, ORDERS))
        order = self.order
        self.sketches = stored(
            annotate(self.docs, f"n bigint, set bigint, prefix array<bigint>{filters}",
                     lambda: lambda part: _sketch(part.column("text"), order.value, percent)).drop("text"), "sketches")

    def postings(self) -> DataFrame:
        """Prefix tokens that at least two different sets have, with the place in each set."""
        every = self.sketches.select("set", "n", F.posexplode("prefix").alias("at", "token"))
        common = every.groupBy("token").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low != high")
        return stored(every.join(common.select("token"), "token").distinct(), "postings")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs that are similar enough, tested under the other orders first."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        names = [f"filter{k}" for k in range(1, ORDERS)]
        sketches = self.sketches.select("set", "n", *names).join(wanted, "set", "left_semi").dropDuplicates(["set"])
        for side in ("a", "b"):
            pairs = pairs.join(sketches.select(F.col("set").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("n", *names)]), side)
        meets = F.lit(True)
        for name in names:
            meets &= F.arrays_overlap(f"a_{name}", f"b_{name}")
        pairs = stored(pairs.where(meets).select("a", "b", "a_n", "b_n"), "pairs")

        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        holders = self.sketches.join(wanted, "set", "left_semi").groupBy("set").agg(F.min("key").alias("key"))
        order = self.order
        sets = stored(annotate(
            self.docs.join(holders.select("key").distinct(), "key", "left_semi").select("text"), "set bigint, tokens binary",
            lambda: lambda part: _sets(part.column("text"), order.value)).drop("text").dropDuplicates(["set"]), "sets")
        full = pairs
        for side in ("a", "b"):
            full = full.join(sets.select(F.col("set").alias(side), F.col("tokens").alias(f"{side}_set")), side)
        full = full.select("a", "b", "a_n", "b_n", "a_set", "b_set")
        union = F.col("a_n") + F.col("b_n") - F.col("shared")
        return stored(full.mapInArrow(_shared_tokens, "a bigint, b bigint, a_n bigint, b_n bigint, shared bigint")
                      .where(F.col("shared") * 100 >= union * self.percent).select("a", "b"), "links")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` %.

    Words are separated by ASCII white space and compared with A-Z in lower case. A set holds the
    distinct runs of ``size`` words; a shorter text is one shingle. Returns a row for each input
    row: ``key``, ``n_shingles`` and ``component_id``, the smallest key that links lead to. The
    result is exact.

    A text without words, null or empty, has no shingles and is alone. Rows that share a key are
    one document. A row without a key takes no part and has a null component.
    """
    join = _Join(docs, size, percent, key, text)
    sketches = join.sketches.where(F.col("key").isNotNull() & (F.col("n") > 0))
    postings = join.postings()

    hubs = postings.groupBy("token").agg(F.min(F.struct("at", "n", "set")).alias("hub"))
    ordered = F.least("hub.set", "row.set").alias("a"), F.greatest("hub.set", "row.set").alias("b")
    stars = stored(postings.select("token", F.struct("at", "n", "set").alias("row")).join(hubs, "token")
                   .where((F.col("row.set") != F.col("hub.set")) & _possible("row", "hub", percent)).select(*ordered).distinct(), "stars")
    # different texts under one key belong together
    same_key = sketches.groupBy("key").agg(F.min("set").alias("a"), F.max("set").alias("b"))
    several = same_key.where("a != b").select("key", "a").join(sketches.select("key", F.col("set").alias("b")), "key").select("a", "b")
    links = stored(join.verified(stars).unionByName(several), "star_links")

    groups = connected_components(links, "a", "b").withColumnRenamed("node", "set")
    placed = postings.join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rows = stored(placed.join(mixed.select("token"), "token").select("token", F.struct("at", "n", "set", "component").alias("row")), "mixed")
    rest = (rows.alias("x").join(rows.select("token", F.col("row").alias("hub")).alias("y"), "token")
            .where((F.col("row.set") < F.col("hub.set")) & (F.col("row.component") != F.col("hub.component")) & _possible("row", "hub", percent))
            .select(*ordered).distinct().join(stars, ["a", "b"], "left_anti"))
    rest = stored(rest, "rest")
    if not rest.isEmpty():
        groups = connected_components(links.unionByName(join.verified(rest)), "a", "b").withColumnRenamed("node", "set")

    members = sketches.select("key", "set").distinct().join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
    least = members.groupBy("component").agg(F.min("key").alias("component_id"))
    found = members.join(least, "component").groupBy("key").agg(F.min("component_id").alias("component_id"))
    return (join.sketches.select("key", "n").join(found, "key", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id")))
