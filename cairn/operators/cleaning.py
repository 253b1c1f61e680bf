"""Column-wise cleaning steps used by the staging models (all single-pass projections)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Strict casts (ANSI): text that does not parse makes the job fail."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL (only NULL) with a default per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def lowercase_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lower-case text columns without trimming."""
    return df.withColumns({c: F.lower(F.col(c)) for c in columns})


def filter_status(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Keep rows whose lower-cased status is exactly one of ``allowed``."""
    return df.where(F.lower(F.col(column)).isin(list(allowed)))


def filter_equals(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Keep rows where every column equals its value (AND of equalities)."""
    cond = F.lit(True)
    for c, v in conditions.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def stamp_ingestion(df: DataFrame, run_at: str | Column, column: str = "ingested_at") -> DataFrame:
    """Stamp every row with the run's load time (one ISO text shared by all feeds of a run)."""
    return df.withColumn(column, F.lit(run_at) if isinstance(run_at, str) else run_at)


def subscription_flag(subscription_id: str = "subscription_id") -> Column:
    """True when a subscription id is present, even an empty one."""
    return F.col(subscription_id).isNotNull()


def milestone_flags(offset: str, months: Iterable[int]) -> list[Column]:
    """One never-NULL boolean per milestone month: offset equals the month."""
    return [F.col(offset).eqNullSafe(F.lit(m)).alias(f"is_month_{m}") for m in months]
