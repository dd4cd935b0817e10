"""Relational sources and sinks over JDBC.

Extracts read a whole table, split into parallel range reads on a numeric
column when one is given, so a large table is not pulled through one
connection.  Table discovery lists one schema's tables from the database's
own catalog views; the query differs per product, so it is a parameter with
ready-made statements for common ones.  Loads convert each landed column to
the target column's type by name before an append.

Connection options (user, password, driver and the like) are passed by the
caller; nothing here stores credentials.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Catalog queries listing (SchemaName, TableName) of one schema's base tables.
DISCOVERY_QUERIES = {
    "ansi": (
        "SELECT table_schema AS SchemaName, table_name AS TableName FROM information_schema.tables "
        "WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE'"
    ),
}


def scan_jdbc(spark: SparkSession, url: str, table: str, split_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 1,
              options: Mapping[str, str] | None = None) -> DataFrame:
    """Full extract of one table; ``partitions`` parallel range reads on
    ``split_column`` between ``lower`` and ``upper`` when given."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(options or {}))
    if split_column is not None:
        r = (r.option("partitionColumn", split_column).option("lowerBound", lower)
             .option("upperBound", upper).option("numPartitions", partitions))
    return r.load()


def discover_tables(spark: SparkSession, url: str, db_schema: str, dialect: str = "ansi",
                    options: Mapping[str, str] | None = None) -> DataFrame:
    """(SchemaName, TableName) of every base table in ``db_schema``."""
    query = DISCOVERY_QUERIES[dialect].format(schema=db_schema.replace("'", "''"))
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**(options or {})).load()


def ingest_database(spark: SparkSession, url: str, db_schema: str, lake, load_date: dt.date,
                    dialect: str = "ansi", options: Mapping[str, str] | None = None) -> DataFrame:
    """Land every discovered table of ``db_schema`` in bronze for ``load_date``,
    each table to its own dated folder; returns rows written per table."""
    out = []
    for row in discover_tables(spark, url, db_schema, dialect, options).collect():
        name = f"{row['SchemaName']}.{row['TableName']}"
        _, n = lake.write(scan_jdbc(spark, url, name, options=options), "bronze",
                          row["TableName"].lower(), load_date, fmt="csv")
        out.append((row["TableName"].lower(), load_date, n))
    return spark.createDataFrame(out, "table_name string, load_date date, rows_written bigint")


def convert_types(df: DataFrame, target: T.StructType) -> DataFrame:
    """Columns of ``target`` taken from ``df`` by name (case-insensitive) and
    cast to the target's types; target columns missing in ``df`` become null.
    Booleans are not numbers: a boolean column cast to a numeric target, or
    the reverse, is refused."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in target.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        kinds = {type(df.schema[src].dataType), type(f.dataType)}
        if T.BooleanType in kinds and any(issubclass(k, T.NumericType) for k in kinds):
            raise TypeError(f"column {src}: cannot convert {df.schema[src].dataType.simpleString()} to {f.dataType.simpleString()}")
        cols.append(F.col(src).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def write_jdbc(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None) -> None:
    """Append rows to an existing table after converting them to its column types."""
    spark = df.sparkSession
    target = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .options(**(options or {})).load().schema
    convert_types(df, target).write.format("jdbc").option("url", url).option("dbtable", table) \
        .options(**(options or {})).mode("append").save()
