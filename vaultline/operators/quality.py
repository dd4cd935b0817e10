"""Data-quality checks on the raw banking tables, before any cleaning.

Each report is one pass over its table feeding aggregates that Spark
pre-aggregates on the map side.  Distinct counts are exact: values are first
reduced to (column, distinct value, rows) and only those pairs are shuffled,
so a column with few values costs little and a column with many values costs
one row per value, never a per-row sort of the whole table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions import duck_sql as q
from vaultline.functions.columns import strict_date, strict_utc_timestamp
from vaultline.sources.schemas import BANKING_TABLES, RAW_KEYS, RAW_SCHEMAS

BLANK_PATTERN = r"^\s*$"


def _is_blank(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.coalesce(c.rlike(BLANK_PATTERN), F.lit(False))
    return F.lit(False)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, blank texts and exact distinct non-null values per column."""
    cells = F.explode(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f.name).cast("string").alias("value"),
            _is_blank(F.col(f.name), f.dataType).alias("blank"),
        )
        for f in df.schema.fields
    ])).alias("cell")
    per_value = df.select(cells).select("cell.*").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("blank").cast("int")).alias("blank")
    )
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("blank") == 1, F.col("n"))), F.lit(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
    )
    return prof.select(F.lit(table_name).alias("table_name"), "column_name", "row_count", "null_count",
                       "blank_count", "distinct_count")


def data_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``column_profile`` of every table, stacked."""
    out = None
    for name, df in tables.items():
        p = column_profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out


def duplicate_profile(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, distinct keys, null-key rows, repeated whole rows and keys whose
    rows disagree, for one table."""
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = whole.groupBy(key).agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
    k = F.col(key)
    return per_key.agg(
        F.sum("rows").alias("row_count"),
        F.count(k).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("rows"))), F.lit(0)).alias("null_key_rows"),
        (F.sum("rows") - F.sum("versions")).alias("repeated_rows"),
        F.count_if(k.isNotNull() & (F.col("versions") >= 2)).alias("conflicting_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "row_count",
             "distinct_keys", "null_key_rows", "repeated_rows", "conflicting_keys")


def duplicate_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        p = duplicate_profile(df, name, RAW_KEYS[name])
        out = p if out is None else out.unionByName(p)
    return out


def orphan_check(child: DataFrame, child_table: str, column: str, parent_keys: DataFrame) -> DataFrame:
    """Rows of ``child`` whose ``column`` names no value of ``parent_keys``
    (a one-column frame).  Child values are counted first, so only distinct
    values meet the parent keys in the join."""
    counts = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(
        F.count(F.lit(1)).alias("n")
    )
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias("v")).where(F.col("v").isNotNull()).distinct()
    flagged = counts.join(parents.withColumn("found", F.lit(True)), "v", "left")
    orphan = F.col("found").isNull()
    return flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("referencing_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_values"),
    ).select(F.lit(child_table).alias("table_name"), F.lit(column).alias("column_name"),
             "referencing_rows", "orphan_rows", "orphan_values")


ORPHAN_CHECKS = (
    ("accounts", "customer_id", "customers", "customer_id"),
    ("atm_pos", "customer_id", "customers", "customer_id"),
    ("credit_card", "customer_id", "customers", "customer_id"),
    ("loans", "customer_id", "customers", "customer_id"),
    ("kyc", "customer_id", "customers", "customer_id"),
    ("digital_logs", "customer_id", "customers", "customer_id"),
    ("fraud_events", "customer_id", "customers", "customer_id"),
    ("fraud_events", "transaction_id", "atm_pos", "transaction_id"),
)


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for child, col, parent, pcol in ORPHAN_CHECKS:
        p = orphan_check(tables[child], child, col, tables[parent].select(pcol))
        out = p if out is None else out.unionByName(p)
    return out


# --- landing-file validation ---------------------------------------------------

LANDING_CHECKS = {
    "kyc": ("kyc_id", {"issue_date": "date", "expiry_date": "date", "uploaded_date": "date"}),
    "digital_logs": ("log_id", {"login_time": "timestamp", "logout_time": "timestamp"}),
    "fraud_events": ("event_id", {"timestamp": "timestamp"}),
}

_ISSUE = "struct<table_name:string,record_id:string,column_name:string,raw_value:string,reason:string>"


def landing_issues(df: DataFrame, table_name: str) -> DataFrame:
    """One row per raw row and failing check: null or blank key, or date and
    time text that is present but not exactly valid."""
    key, checks = LANDING_CHECKS[table_name]
    k = F.col(key)
    issues = [
        F.when(k.isNull() | k.rlike(BLANK_PATTERN),
               F.struct(F.lit(table_name), k, F.lit(key), k, F.lit("null key")).cast(_ISSUE))
    ]
    for col, kind in checks.items():
        c = F.col(col)
        present = c.isNotNull() & ~c.rlike(BLANK_PATTERN)
        parsed = strict_date(c) if kind == "date" else strict_utc_timestamp(c)
        reason = "bad date" if kind == "date" else "bad timestamp"
        issues.append(F.when(present & parsed.isNull(),
                             F.struct(F.lit(table_name), k, F.lit(col), c, F.lit(reason)).cast(_ISSUE)))
    found = F.filter(F.array(*issues), lambda x: x.isNotNull())
    return df.select(F.inline(found))


def validate_landing_files(tables: Mapping[str, DataFrame]) -> DataFrame:
    out = None
    for name in LANDING_CHECKS:
        p = landing_issues(tables[name], name)
        out = p if out is None else out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# DuckDB statements of the same results over the raw tables.


def _profile_sql(table: str) -> str:
    parts = []
    for f in RAW_SCHEMAS[table].fields:
        c = f'"{f.name}"'
        blank = (f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))"
                 if isinstance(f.dataType, T.StringType) else "0")
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
            f"count(*) - count({c}) AS null_count, ({blank})::bigint AS blank_count, "
            f"count(DISTINCT {c}) AS distinct_count FROM {table}"
        )
    return " UNION ALL ".join(parts)


DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(_profile_sql(t) for t in BANKING_TABLES)


def _dup_sql(table: str) -> str:
    key = RAW_KEYS[table]
    return f"""SELECT '{table}' AS table_name, '{key}' AS key_column, sum(rows)::bigint AS row_count,
  count({key}) AS distinct_keys, coalesce(sum(rows) FILTER (WHERE {key} IS NULL), 0)::bigint AS null_key_rows,
  (sum(rows) - sum(versions))::bigint AS repeated_rows,
  count(*) FILTER (WHERE {key} IS NOT NULL AND versions >= 2) AS conflicting_keys
FROM (SELECT {key}, count(*) AS versions, sum(n) AS rows
      FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY {key})"""


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(_dup_sql(t) for t in BANKING_TABLES)


def _orphan_sql(child: str, col: str, parent: str, pcol: str) -> str:
    return f"""SELECT '{child}' AS table_name, '{col}' AS column_name, count(*) AS referencing_rows,
  count(*) FILTER (WHERE p.v IS NULL) AS orphan_rows, count(DISTINCT c.{col}) FILTER (WHERE p.v IS NULL) AS orphan_values
FROM {child} c LEFT JOIN (SELECT DISTINCT {pcol} AS v FROM {parent} WHERE {pcol} IS NOT NULL) p ON c.{col} = p.v
WHERE c.{col} IS NOT NULL"""


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(_orphan_sql(*c) for c in ORPHAN_CHECKS)


def _landing_sql(table: str) -> str:
    key, checks = LANDING_CHECKS[table]
    parts = [f"""SELECT '{table}' AS table_name, {key} AS record_id, '{key}' AS column_name, {key} AS raw_value,
  'null key' AS reason FROM {table} WHERE {key} IS NULL OR regexp_full_match({key}, '\\s*')"""]
    for col, kind in checks.items():
        c = f'"{col}"'
        parsed = q.strict_date(c) if kind == "date" else q.strict_timestamp(c)
        reason = "bad date" if kind == "date" else "bad timestamp"
        parts.append(f"""SELECT '{table}', {key}, '{col}', {c}, '{reason}' FROM {table}
  WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '\\s*') AND {parsed} IS NULL""")
    return " UNION ALL ".join(parts)


VALIDATE_LANDING_FILES_SQL = " UNION ALL ".join(_landing_sql(t) for t in LANDING_CHECKS)
