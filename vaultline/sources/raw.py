"""Readers for the raw banking extracts as they land (Parquet by default)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vaultline.sources.schemas import RAW_SCHEMAS


def raw_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Only the columns a query uses are read from the columnar files, and row
    filters on them reach the scan.
    """
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(raw_path(source_dir, table))


def read_raw_tables(spark: SparkSession, source_dir: str, tables) -> dict[str, DataFrame]:
    return {t: read_raw(spark, source_dir, t) for t in tables}
