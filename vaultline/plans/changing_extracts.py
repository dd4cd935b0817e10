"""Landing a source whose extracts gain, lose and reorder columns.

An extract's columns are known from its header line only.  Each one is landed as
it is, for its own load date; readers match columns by name, whatever their case
and place, and see null where an extract lacks one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.plans.erasure import current_versions
from vaultline.plans.lake import Lake
from vaultline.sources.bronze import CSV_OPTIONS


def read_by_header(lake: Lake, folder: str) -> DataFrame:
    """Delimited text with the columns of its header line, all of them text."""
    return lake.spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("recursiveFileLookup", "true").csv(folder)


def land_extract(lake: Lake, table: str, folder: str, load_date: dt.date) -> int:
    """Land one extract; a rerun replaces that load date only.  Returns the rows written."""
    return lake.write(read_by_header(lake, folder), "bronze", table, load_date, fmt="csv")[1]


def extracts(lake: Lake, table: str) -> dict[dt.date, DataFrame]:
    """The landed extracts by load date, oldest first, with column names in lower case."""
    versions = current_versions(lake).where((F.col("layer") == "bronze") & (F.col("table_name") == table)).orderBy("load_date").collect()
    found = {v["load_date"]: read_by_header(lake, v["path"]) for v in versions}
    return {day: rows.toDF(*map(str.lower, rows.columns)) for day, rows in found.items()}


def column_changes(lake: Lake, table: str) -> DataFrame:
    """For each extract, its columns that no earlier one had, and those of earlier ones that it lacks."""
    known, report = [], []
    for day, rows in extracts(lake, table).items():
        report.append((day, [c for c in rows.columns if c not in known], [c for c in known if c not in rows.columns]))
        known += report[-1][1]
    return lake.spark.createDataFrame(report, "load_date date, added array<string>, missing array<string>")


def read_extracts(lake: Lake, table: str) -> DataFrame:
    """All extracts as one table: ``load_date``, then every column in order of its first appearance.

    Values are text as received; only empty text becomes null.
    """
    result = None
    for day, rows in extracts(lake, table).items():
        part = rows.select(F.lit(day).alias("load_date"), *[F.nullif(c, F.lit("")).alias(c) for c in rows.columns])
        result = part if result is None else result.unionByName(part, allowMissingColumns=True)
    if result is None:
        raise FileNotFoundError(f"no extract of {table} has been landed")
    return result
