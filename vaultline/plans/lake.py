"""The bronze / silver / gold lake: versioned folders, a commit log, a catalog.

Every write of a table goes to a new, never reused folder; the write becomes
visible only when a row describing it is in the lake's commit log
(``<root>/_log``).  A job writes the rows of all its writes at once, as one
folder of its own, so its tables become visible together or not at all and
jobs that commit at the same time never touch each other's files.  Readers resolve a table through the log (its newest
commit), and gold tables are also registered in the catalog, pointed at their
newest folder.  So:

- a rerun for a load date replaces that date's snapshot (a newer commit) and
  leaves other dates alone;
- a job stopped partway leaves only uncommitted folders that nothing reads, so
  rerunning it gives the same visible tables as one uninterrupted run;
- nothing is overwritten in place, and an executor lost during a write cannot
  leave a half-written table behind; only erasing customers deletes versions;
- the log doubles as the audit trail of gold writes and compactions, and it
  survives the session (the default catalog does not, so tables are
  re-registered from the log).

Layout: ``<root>/<layer>/<table>/[load_date=<d>/]v-<stamp>-<id>/`` with layers
bronze, silver, gold, quarantine and market.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid
import threading
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.rules import DEFAULT_SNAPSHOT_DATE
from vaultline.operators import enrich, quality, summaries
from vaultline.operators.silver import silver_table
from vaultline.session import delete_folder, lake_root, path_exists
from vaultline.sources import bronze, market
from vaultline.sources.raw import read_raw
from vaultline.sources.schemas import (
    BANKING_TABLES, DATABASE_TABLES, GOLD_NAMES, LANDING_TABLES, RAW_SCHEMAS, SILVER_NAMES,
)

LOG_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("operation", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

REPORT_LOAD = "table_name string, load_date date, rows_written bigint"
REPORT_SILVER = "table_name string, load_date date, rows_in bigint, rows_out bigint"
REPORT_GOLD = "table_name string, row_count bigint"


def in_parallel(fn, items, workers: int = 8) -> list:
    """``fn`` over ``items`` as concurrent Spark jobs of one application,
    results in item order.  Independent table writes share the cluster
    instead of queueing behind each other's small stages."""
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


class Lake:
    """A lake rooted at ``root`` whose gold tables live in catalog ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: str = "gold"):
        self.spark = spark
        self.root = root
        self.schema = schema
        self._pending: list | None = None
        self._lock = threading.Lock()
        self._made: set[str] = set()

    @classmethod
    def for_session(cls, spark: SparkSession, schema: str = "gold") -> Lake:
        return cls(spark, lake_root(spark), schema)

    # --- commit log ----------------------------------------------------------

    @property
    def log_root(self) -> str:
        return os.path.join(self.root, "_log")

    def log(self) -> DataFrame:
        """All commits; ``version`` numbers those of each table from 0, by time."""
        if path_exists(self.spark, self.log_root):
            rows = self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(self.log_root)
        else:
            rows = self.spark.createDataFrame([], LOG_SCHEMA)
        order = Window.partitionBy("layer", "table_name").orderBy("committed_at", "path")
        return rows.withColumn("version", (F.row_number().over(order) - 1).cast("long"))

    def commits(self, layer: str, table: str, load_date: dt.date | None = None) -> DataFrame:
        """Commits of one table (for one load date when given), newest first."""
        rows = self.log().where((F.col("layer") == layer) & (F.col("table_name") == table))
        if load_date is not None:
            rows = rows.where(F.col("load_date") == F.lit(load_date))
        return rows.orderBy(F.desc("version"))

    def _append(self, rows: list[tuple]) -> None:
        folder = os.path.join(self.log_root, f"commit-{uuid.uuid4().hex}")
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(folder)

    @contextmanager
    def transaction(self):
        """Commit every write made inside the block together at its end; if
        the block raises, none of them becomes visible."""
        if self._pending is not None:
            yield self
            return
        self._pending = []
        try:
            yield self
            if self._pending:
                self._append(self._pending)
        finally:
            self._pending = None

    def latest(self, layer: str, table: str, load_date: dt.date | None = None):
        """Newest commit of a table (for one load date when given), or None."""
        return self.commits(layer, table, load_date).first()

    def latest_path(self, layer: str, table: str, load_date: dt.date | None = None) -> str:
        c = self.latest(layer, table, load_date)
        if c is None:
            raise FileNotFoundError(f"no committed {layer} table {table} for {load_date}")
        return c["path"]

    def commit(self, layer: str, table: str, load_date: dt.date | None, operation: str,
               path: str, row_count: int) -> None:
        row = (layer, table, load_date, operation, path, int(row_count), dt.datetime.now(dt.timezone.utc))
        with self._lock:
            if self._pending is not None:
                self._pending.append(row)
                return
        self._append([row])

    # --- writes ----------------------------------------------------------------

    def new_folder(self, layer: str, table: str, load_date: dt.date | None = None) -> str:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        parts = [self.root, layer, table]
        if load_date is not None:
            parts.append(f"load_date={load_date.isoformat()}")
        parts.append(f"v-{stamp}-{uuid.uuid4().hex[:8]}")
        path = os.path.join(*parts)
        self._made.add(path)
        return path

    def remove_own(self, paths: Iterable[str]) -> None:
        """Delete those of ``paths`` that this object wrote itself; all others are left alone."""
        for path in self._made.intersection(paths):
            delete_folder(self.spark, path)
            self._made.discard(path)

    def write(self, df: DataFrame, layer: str, table: str, load_date: dt.date | None = None,
              fmt: str = "parquet", operation: str = "WRITE", max_records_per_file: int | None = None,
              row_count: int | None = None, text_compression: str = "none") -> tuple[str, int]:
        """Write ``df`` as a new version of a table and commit it; returns (path, rows).

        Parquet row counts come from the written files' footers; text
        versions are counted on ``df`` (a metadata-only count when it is a
        plain columnar scan, as landed extracts are) unless the caller knows
        their ``row_count``."""
        path = self.new_folder(layer, table, load_date)
        if fmt == "csv":
            bronze.write_delimited(df, path, text_compression)
            rows = df.count() if row_count is None else row_count
        elif fmt == "json":
            bronze.write_json_lines(df, path, text_compression)
            rows = df.count() if row_count is None else row_count
        else:
            w = df.write.mode("errorifexists").option("compression", "zstd")
            if max_records_per_file:
                w = w.option("maxRecordsPerFile", max_records_per_file)
            w.parquet(path)
            rows = self.spark.read.parquet(path).count()
        self.commit(layer, table, load_date, operation, path, rows)
        return path, rows

    # --- catalog ---------------------------------------------------------------

    def qualified(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def point_catalog(self, table: str, path: str, create_only: bool = False) -> None:
        """Make ``<schema>.<table>`` serve the files at ``path``."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema}")
        name = self.qualified(table)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        if self.spark.catalog.tableExists(name):
            if not create_only:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        else:
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{location}'")
        self.spark.catalog.refreshTable(name)


# --- landing ------------------------------------------------------------------------


def _report(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def land_source_tables(spark: SparkSession, source_dir: str, lake: Lake,
                       load_date: dt.date = DEFAULT_SNAPSHOT_DATE, tables=DATABASE_TABLES) -> DataFrame:
    """Full extracts of the database tables into dated, fully quoted bronze text."""
    def land(t):
        return t, load_date, lake.write(read_raw(spark, source_dir, t), "bronze", t, load_date, fmt="csv")[1]

    with lake.transaction():
        out = in_parallel(land, tables)
    return _report(spark, out, REPORT_LOAD)


def land_landing_files(spark: SparkSession, source_dir: str, lake: Lake,
                       load_date: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Landing files copied unchanged into dated bronze folders: KYC and
    session logs as quoted text, the fraud feed as JSON Lines, all with gzip."""
    def land(t):
        fmt = "json" if t == "fraud_events" else "csv"
        return t, load_date, lake.write(read_raw(spark, source_dir, t), "bronze", t, load_date, fmt=fmt, text_compression="gzip")[1]

    with lake.transaction():
        out = in_parallel(land, LANDING_TABLES)
    return _report(spark, out, REPORT_LOAD)


def land_market_quotes(spark: SparkSession, source_dir: str, lake: Lake,
                       load_date: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Market quote documents flattened to rows in the dated bronze market folder."""
    flat = market.flatten_market_quotes(read_raw(spark, source_dir, "market_quotes"))
    _, n = lake.write(flat, "bronze", "market", load_date, fmt="csv")
    return _report(spark, [("market", load_date, n)], REPORT_LOAD)


def ingest_landing(spark: SparkSession, raw_folder: str, lake: Lake, table: str,
                   load_date: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Copy every delimited file under ``raw_folder`` (nested folders
    included, no partition discovery) into the table's dated bronze folder,
    values unchanged; returns rows written."""
    src = bronze.read_delimited(spark, raw_folder, RAW_SCHEMAS[table])
    with lake.transaction():
        _, n = lake.write(src, "bronze", table, load_date, fmt="csv")
    return _report(spark, [(table, load_date, n)], REPORT_LOAD)


def read_bronze(lake: Lake, table: str, load_date: dt.date) -> DataFrame:
    """A bronze table of one load date, read with its declared source schema."""
    path = lake.latest_path("bronze", table, load_date)
    if table == "fraud_events":
        return bronze.read_json_lines(lake.spark, path, RAW_SCHEMAS[table])
    return bronze.read_delimited(lake.spark, path, RAW_SCHEMAS[table])


# --- silver --------------------------------------------------------------------------


def refresh_silver(spark: SparkSession, lake: Lake, load_date: dt.date = DEFAULT_SNAPSHOT_DATE,
                   source_dir: str | None = None) -> DataFrame:
    """Rebuild the eight silver snapshots for ``load_date``.

    Reads the raw tables from ``source_dir`` when given, else that date's
    bronze folders.  Rows read and kept are counted during the one pass that
    writes each snapshot."""
    def rebuild(t):
        raw = read_raw(spark, source_dir, t) if source_dir else read_bronze(lake, t, load_date)
        _, kept = lake.write(silver_table(raw, t), "silver", SILVER_NAMES[t], load_date)
        return SILVER_NAMES[t], load_date, raw.count(), kept

    with lake.transaction():
        out = in_parallel(rebuild, BANKING_TABLES)
    return _report(spark, out, REPORT_SILVER)


def read_silver(lake: Lake, table: str, load_date: dt.date) -> DataFrame:
    """Silver snapshot of a raw table (by its raw name) for one load date."""
    return lake.spark.read.parquet(lake.latest_path("silver", SILVER_NAMES[table], load_date))


def write_quarantine(spark: SparkSession, source_dir: str, lake: Lake,
                     load_date: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Failing values of the landing files saved for ``load_date``; silver is
    still built from all rows.  Returns the quarantined rows."""
    issues = quality.validate_landing_files({t: read_raw(spark, source_dir, t) for t in LANDING_TABLES})
    path, _ = lake.write(issues, "quarantine", "landing_files", load_date)
    return spark.read.parquet(path)


# --- gold -----------------------------------------------------------------------------


def gold_frames(lake: Lake, load_date: dt.date, as_of: dt.date) -> dict[str, DataFrame]:
    """The eight gold tables computed from one silver snapshot, by gold name."""
    s = {t: read_silver(lake, t, load_date) for t in BANKING_TABLES}
    e = enrich
    return {
        GOLD_NAMES["customers"]: e.enrich_customers(s["customers"], as_of),
        GOLD_NAMES["accounts"]: e.enrich_accounts(s["accounts"], as_of),
        GOLD_NAMES["atm_pos"]: summaries.daily_transactions(e.enrich_transactions(s["atm_pos"])),
        GOLD_NAMES["credit_card"]: summaries.card_portfolio(e.enrich_cards(s["credit_card"])),
        GOLD_NAMES["loans"]: e.enrich_loans(s["loans"], as_of),
        GOLD_NAMES["kyc"]: e.enrich_kyc(s["kyc"], as_of),
        GOLD_NAMES["digital_logs"]: e.enrich_sessions(s["digital_logs"]),
        GOLD_NAMES["fraud_events"]: e.enrich_fraud(s["fraud_events"]),
    }


def publish_gold(spark: SparkSession, lake: Lake, load_date: dt.date = DEFAULT_SNAPSHOT_DATE,
                 as_of: dt.date = DEFAULT_SNAPSHOT_DATE,
                 max_records_per_file: int | Mapping[str, int] | None = None) -> DataFrame:
    """Write the eight gold tables in full from the silver snapshot of
    ``load_date``, register or repoint ``<schema>.<name>``, log each write.
    ``max_records_per_file`` (one limit, or one per table) caps file sizes."""
    frames = gold_frames(lake, load_date, as_of)

    def limit(name):
        if isinstance(max_records_per_file, Mapping):
            return max_records_per_file.get(name)
        return max_records_per_file

    def build(name):
        return name, *lake.write(frames[name], "gold", name, load_date, max_records_per_file=limit(name))

    with lake.transaction():
        written = in_parallel(build, frames)
    for name, path, _ in written:
        lake.point_catalog(name, path)
    return _report(spark, [(name, n) for name, _, n in written], REPORT_GOLD)


def register_gold_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    """Create schema and catalog tables over the newest gold folders where
    missing (existing tables are left alone) and count rows through the catalog."""
    names = list(GOLD_NAMES.values())
    for name in names:
        lake.point_catalog(name, lake.latest_path("gold", name), create_only=True)
    out = in_parallel(lambda name: (name, spark.table(lake.qualified(name)).count()), names)
    return _report(spark, out, REPORT_GOLD)


def scan_gold(lake: Lake, table: str) -> DataFrame:
    """A gold table through the catalog, registering it from the log if the
    session does not know it yet."""
    name = lake.qualified(table)
    if not lake.spark.catalog.tableExists(name):
        lake.point_catalog(table, lake.latest_path("gold", table), create_only=True)
    return lake.spark.table(name)


def file_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    """(data files, total bytes) of a Parquet folder, from file metadata."""
    r = (
        spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size").distinct()
        .agg(F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")).collect()[0]
    )
    return int(r["files"]), int(r["bytes"] or 0)


def compact_table(spark: SparkSession, lake: Lake, table: str = "fraud",
                  target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite a gold table's files into about ``total / target_bytes`` files.

    The rows are read once and written without a shuffle (``coalesce``); the
    catalog table is repointed at the new folder and the compaction is logged,
    so later writes and readers follow the table's current location."""
    current = lake.latest("gold", table)
    if current is None:
        raise FileNotFoundError(f"gold table {table} has never been written")
    files_before, total = file_stats(spark, current["path"])
    target_files = max(1, math.ceil(total / target_bytes))
    df = spark.read.parquet(current["path"])
    if target_files < files_before:
        df = df.coalesce(target_files)
    path = lake.new_folder("gold", table, current["load_date"])
    df.write.mode("errorifexists").parquet(path)
    rows_before = spark.read.parquet(current["path"]).count()
    rows_after = spark.read.parquet(path).count()
    if rows_after != rows_before:
        raise RuntimeError(f"compaction of {table} changed row count {rows_before} -> {rows_after}")
    lake.commit("gold", table, current["load_date"], "COMPACT", path, rows_after)
    lake.point_catalog(table, path)
    files_after, _ = file_stats(spark, path)
    return spark.createDataFrame(
        [(table, rows_before, rows_after, files_before, files_after)],
        "table_name string, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint",
    )


def table_history(lake: Lake) -> DataFrame:
    """Audit trail of gold writes and compactions, per table newest first."""
    return lake.log().where(F.col("layer") == "gold").select(
        "table_name", "version", "operation", "load_date", "row_count"
    ).orderBy(F.asc("table_name"), F.desc("version"))


def daily_batch_run(spark: SparkSession, source_dir: str, lake: Lake,
                    load_date: dt.date = DEFAULT_SNAPSHOT_DATE, as_of: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Land all sources, rebuild silver from that date's bronze, publish gold.

    Stages run in order and each starts only after the previous one returned;
    an exception stops the run.  Every stage only adds committed versions, so
    rerunning the date after a failure, or after success, yields the same
    visible tables and the same report."""
    rows = []
    for rep in (land_source_tables(spark, source_dir, lake, load_date),
                land_landing_files(spark, source_dir, lake, load_date),
                land_market_quotes(spark, source_dir, lake, load_date)):
        rows += [("bronze", r["table_name"], r["rows_written"]) for r in rep.collect()]
    rows += [("silver", r["table_name"], r["rows_out"])
             for r in refresh_silver(spark, lake, load_date).collect()]
    rows += [("gold", r["table_name"], r["row_count"])
             for r in publish_gold(spark, lake, load_date, as_of).collect()]
    return _report(spark, rows, "stage string, table_name string, rows bigint")
