"""Bronze text files: delimited extracts and JSON Lines feeds as landed.

Delimited files carry a header, comma separators, every field in double
quotes and backslash escapes, and keep leading and trailing spaces.  They are
read back with the declared source schema, never inferred.

A file is read by one task, so files hold a bounded number of rows.  Extracts
of database tables land as plain text for other tools; feeds and rewritten
versions are compressed with gzip to about a sixth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vaultline.sources.schemas import RAW_SCHEMAS

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}

ROWS_PER_FILE = 1_000_000


def write_delimited(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as fully quoted delimited text into a new folder."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS, compression=compression, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read delimited bronze text with the declared schema (nested folders included)."""
    return (
        spark.read.schema(schema).options(**CSV_OPTIONS)
        .option("multiLine", "true").option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true").csv(path)
    )


def write_json_lines(df: DataFrame, path: str, compression: str = "none") -> None:
    """One JSON object per line with the source field names; nulls are omitted."""
    df.write.mode("errorifexists").options(compression=compression, maxRecordsPerFile=ROWS_PER_FILE).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").option("recursiveFileLookup", "true").json(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Delimited text with a header; typed by ``schema`` when given, else
    inferred (an extra pass, and identifiers lose leading zeros, so declared
    schemas are preferred)."""
    r = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("recursiveFileLookup", "true")
    r = r.schema(schema) if schema is not None else r.option("inferSchema", "true")
    return r.csv(path)


def scan_fraud_events(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """The fraud feed as landed: JSON Lines (``fmt='json'``) or delimited text."""
    schema = RAW_SCHEMAS["fraud_events"]
    return read_json_lines(spark, path, schema) if fmt == "json" else read_delimited(spark, path, schema)
