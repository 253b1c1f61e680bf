"""Ordered work on long histories, cut into time slices so that no key's rows must fit one task.

A window over all rows of a key runs in one task, however many rows a busy key has. Here the rows of
a key and a time slice meet in one task, and what has to pass from slice to slice is a row or two
for each, so the only windows over a whole key are bounded by the length of the calendar.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600

_SLICE = "__slice"


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Seconds from one instant to another, with fractions."""
    earlier, later = (F.unix_micros(F.col(c) if isinstance(c, str) else c) for c in (earlier, later))
    return (later - earlier) / 1e6


def _slice_of(time: str, seconds: int) -> Column:
    return F.expr(f"unix_micros({time}) div {seconds * 1_000_000}L")


def _joined(pieces: DataFrame, keys: list[str], gap_seconds: int, counts: Iterable[str]) -> DataFrame:
    """Join the pieces of each of ``keys`` that lie at most ``gap_seconds`` apart, and add up their ``counts``.

    The rows are sorted once and then only pass by: most sessions are short, so an aggregation would
    hold nearly as many groups in memory as there are rows. ``__inner`` says whether a session has others on both sides.
    """
    by_start = Window.partitionBy(*keys).orderBy("session_start")
    so_far = by_start.rowsBetween(Window.unboundedPreceding, 0)
    # the last piece of each session, with the totals up to there and the start of the session that follows
    ends = pieces.withColumns({
        "__first": F.first("session_start").over(so_far), "__next": F.lead("session_start").over(by_start),
        **{name: F.sum(name).over(so_far) for name in counts},
    }).where(F.col("__next").isNull() | (seconds_between("session_end", "__next") > gap_seconds))
    start = F.lag("__next").over(by_start)
    return ends.select(
        *keys, F.coalesce(start, "__first").alias("session_start"), "session_end",
        *[(F.col(name) - F.lag(name, 1, 0).over(by_start)).alias(name) for name in counts],
        (start.isNotNull() & F.col("__next").isNotNull()).alias("__inner"))


def sessions(events: DataFrame, user: str, time: str, gap_seconds: int, counts: Mapping[str, Column],
             slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Split the events of each user where more than ``gap_seconds`` pass without one.

    Returns a row for each session: ``user``, ``session_start``, ``session_end``, and for each of
    ``counts`` how many of its events meet the condition. Events without a user or time are left out,
    and rows equal in all columns count once.
    """
    timed = events.where(F.col(user).isNotNull() & F.col(time).isNotNull()).withColumn(_SLICE, _slice_of(time, slice_seconds))
    # sorted by all columns, a repeat follows the row it repeats
    others = [c for c in events.columns if c != user]
    by_row = Window.partitionBy(user, _SLICE).orderBy(time, *[c for c in others if c != time])
    repeat = reduce(and_, [F.lag(c).over(by_row).eqNullSafe(F.col(c)) for c in others])
    once = timed.withColumn("__repeat", repeat).where("not __repeat")
    pieces = _joined(once.select(
        user, _SLICE, F.col(time).alias("session_start"), F.col(time).alias("session_end"),
        *[F.when(c, 1).otherwise(0).cast("long").alias(name) for name, c in counts.items()]), [user, _SLICE], gap_seconds, counts)
    # Only the first and last piece of a slice can go on in another slice; all others stay where they are.
    apart = pieces.withColumn("__apart", F.when(F.col("__inner"), F.col(_SLICE)))
    return _joined(apart, [user, "__apart"], gap_seconds, counts).drop("__apart", "__inner")


def attach_latest(rows: DataFrame, facts: DataFrame, key: str, time: str, fact: str,
                  slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add the key's latest fact at or before each row's time, and its first fact of all.

    ``facts`` holds ``key``, ``time`` and ``fact``, at most one for each key and time. The new columns
    ``latest`` and ``first`` are structs of the fact's ``time`` and ``fact``, null where there is none.
    A row without a time has neither. Rows equal in all columns count once.
    """
    dated = facts.where(F.col(key).isNotNull()).select(key, _slice_of(time, slice_seconds).alias(_SLICE), F.struct(time, fact).alias("__fact"))
    sliced = rows.withColumn(_SLICE, _slice_of(time, slice_seconds))

    # What each slice of a key begins with: the last fact of the slices before.
    ends = (dated.groupBy(key, _SLICE).agg(F.max("__fact").alias("__last"), F.min("__fact").alias("__first"))
            .unionByName(sliced.where(F.col(_SLICE).isNotNull() & F.col(key).isNotNull()).select(key, _SLICE).distinct(), allowMissingColumns=True)
            .groupBy(key, _SLICE).agg(F.max("__last").alias("__last"), F.min("__first").alias("__first")))
    earlier = Window.partitionBy(key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    openings = ends.select(key, _SLICE, F.last("__last", ignorenulls=True).over(earlier).alias("latest"),
                           F.min("__first").over(Window.partitionBy(key)).alias("first"), F.lit(0).alias("__kind"))

    # One ordered pass over the opening, the facts and the rows of each slice.
    row = F.struct(*[f"`{c}`" for c in rows.columns])
    mixed = (
        openings.unionByName(dated.select(key, _SLICE, F.col("__fact").alias("latest"), F.lit(1).alias("__kind")), allowMissingColumns=True)
        .withColumn("__at", F.col(f"latest.{time}"))
        .unionByName(sliced.select(key, _SLICE, F.lit(2).alias("__kind"), F.col(time).alias("__at"), row.alias("__row")), allowMissingColumns=True)
    )
    so_far = Window.partitionBy(key, _SLICE).orderBy(F.col("__at").asc_nulls_first(), "__kind").rowsBetween(Window.unboundedPreceding, 0)
    found = mixed.select(key, _SLICE, "__kind", "__row", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("latest", "first")])
    return found.where("__kind = 2").dropDuplicates([key, _SLICE, "__row"]).select("__row.*", "latest", "first")


def tallies_at(probes: DataFrame, facts: DataFrame, key: str, time: str, order: str, kind: str, kinds: list[str],
               slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add to each probe what the facts of its key look like at its time.

    The new columns are ``before``, how many facts of each of ``kinds`` lie before that time; ``last``,
    the last of these facts; and ``next``, the first fact at or after it. Facts of one time go by
    ``order``. ``probes`` hold ``key`` and ``time``, neither of them null.
    """
    fact = F.struct(time, order, kind)
    marks = facts.select(key, time, _slice_of(time, slice_seconds).alias(_SLICE), fact.alias("__fact"), *[(F.col(kind) == k).cast("long").alias(k) for k in kinds])
    row = F.struct(*[f"`{c}`" for c in probes.columns])
    asked = probes.select(key, time, _slice_of(time, slice_seconds).alias(_SLICE), row.alias("__row"))

    # What lies before and after each slice of a key.
    sums = [F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in kinds]
    slices = marks.unionByName(asked.select(key, _SLICE), allowMissingColumns=True).groupBy(key, _SLICE).agg(
        *sums, F.max("__fact").alias("__max"), F.min("__fact").alias("__min"))
    by_slice = Window.partitionBy(key).orderBy(_SLICE)
    past, future = by_slice.rowsBetween(Window.unboundedPreceding, -1), by_slice.rowsBetween(1, Window.unboundedFollowing)
    around = slices.select(key, _SLICE, *[F.coalesce(F.sum(k).over(past), F.lit(0)).alias(f"__{k}") for k in kinds],
                           F.max("__max").over(past).alias("__past"), F.min("__min").over(future).alias("__future"))

    # Within a slice, a probe stands before the facts of its own time.
    by_time = Window.partitionBy(key, _SLICE).orderBy(time, F.col("__row").isNull())
    so_far, from_here = by_time.rowsBetween(Window.unboundedPreceding, 0), by_time.rowsBetween(0, Window.unboundedFollowing)
    inside = marks.unionByName(asked, allowMissingColumns=True).select(
        key, _SLICE, "__row", *[F.coalesce(F.sum(k).over(so_far), F.lit(0)).alias(k) for k in kinds],
        F.max("__fact").over(so_far).alias("__last"), F.min("__fact").over(from_here).alias("__next")).where("__row is not null")
    return inside.join(around, [key, _SLICE]).select(
        "__row.*", F.struct(*[(F.col(k) + F.col(f"__{k}")).alias(k) for k in kinds]).alias("before"),
        F.coalesce("__last", "__past").alias("last"), F.coalesce("__next", "__future").alias("next"))
