"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cairn.session import new_run_folder

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back: later steps start from the
    written table, so a lost executor costs none of the work before it. The shuffle files of the
    step are of no more use then, and Spark is told to drop them."""
    spark = df.sparkSession
    path = f"{new_run_folder(spark, 'llm')}/{label}"
    before = spark.conf.get(_DROP_SHUFFLES, "false")
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
