"""Declarative data-quality checks: not_null, unique and accepted_values.

Single checks return their violations (a check passes when none come back). The report form
evaluates all not_null and accepted_values rules of a model in one conditional aggregation
(one pass, partial aggregation, one row to the driver side) and each unique rule as one
grouped count, so a model is scanned once per unique key plus once for everything else.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_NULL, UNIQUE, ACCEPTED_VALUES = "not_null", "unique", "accepted_values"

REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("check", T.StringType(), False),
    T.StructField("failures", T.LongType(), False),
    T.StructField("passed", T.BooleanType(), False),
])


@dataclass(frozen=True)
class Rule:
    column: str
    check: str
    values: tuple = field(default=())


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_report(model: str, df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One report row per rule: model, column_name, check, failures, passed."""
    spark: SparkSession = df.sparkSession
    parts: list[DataFrame] = []
    row_rules = [r for r in rules if r.check in (NOT_NULL, ACCEPTED_VALUES)]
    if row_rules:
        counts = []
        for i, r in enumerate(row_rules):
            c = F.col(r.column)
            bad = c.isNull() if r.check == NOT_NULL else (c.isNotNull() & ~c.isin(list(r.values)))
            counts.append(F.count_if(bad).alias(f"r{i}"))
        agg = df.agg(*counts)
        stack = F.explode(F.array(*[
            F.struct(F.lit(r.column).alias("column_name"), F.lit(r.check).alias("check"),
                     F.col(f"r{i}").cast("long").alias("failures"))
            for i, r in enumerate(row_rules)
        ])).alias("s")
        parts.append(agg.select(stack).select("s.*"))
    for r in rules:
        if r.check == UNIQUE:
            dupes = check_unique(df, r.column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(dupes.select(F.lit(r.column).alias("column_name"), F.lit(UNIQUE).alias("check"),
                                      F.col("failures").cast("long")))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    merged = reduce(DataFrame.unionByName, parts)
    return merged.select(
        F.lit(model).alias("model"), "column_name", "check", "failures",
        (F.col("failures") == 0).alias("passed"),
    )
