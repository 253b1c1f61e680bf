"""Scans of the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cairn.sources.schemas import RAW_TABLES


def scan_source(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one Parquet table with a declared schema (no inference, filters and columns pushed
    down to the scan by Catalyst)."""
    return spark.read.schema(schema).parquet(path)


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return scan_source(spark, f"{data_dir.rstrip('/')}/{name}.parquet", RAW_TABLES[name])
