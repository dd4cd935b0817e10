"""Erasing customers from every layer of the lake.

The bronze extracts of all load dates are rewritten without the customers' rows
where they hold any, and appear together in one commit.  Silver and gold are
then rebuilt from what remains.  A layer is rebuilt whenever it is older than
the one below it, so a run that stopped halfway is finished by running it again,
even though the customers are gone from bronze by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.plans import lake as L
from vaultline.session import cut_lineage
from vaultline.sources.schemas import BANKING_TABLES

REPORT = "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"
LAYERS = ("bronze", "silver", "gold", "masked")
#: Up to this many ids (about 100 MB) are sent to all executors instead of moving every row of every table.
BROADCAST_IDS = 1_000_000


def customers_who_left(accounts: DataFrame) -> DataFrame:
    """``customer_id`` of the customers whose accounts are all closed."""
    closed = F.coalesce(F.col("account_status") == "Closed", F.lit(False))
    return accounts.where("customer_id is not null").groupBy("customer_id").agg(F.every(closed).alias("left")).where("left").select("customer_id")


def current_versions(lake: L.Lake) -> DataFrame:
    """The newest commit of every table, for bronze and silver one of each load date."""
    dated = F.when(F.col("layer").isin("bronze", "silver"), F.col("load_date"))
    newest = Window.partitionBy("layer", "table_name", dated).orderBy(F.desc("version"))
    return lake.log().where(F.col("layer").isin(*LAYERS)).withColumn("age", F.row_number().over(newest)).where("age = 1")


def erase_customers(lake: L.Lake, ids: DataFrame | None = None) -> DataFrame:
    """Erase customers and report, for each bronze table, its rows before, erased and after.

    ``ids`` (``customer_id``) are matched exactly; by default they are the
    customers who left by the newest accounts extract.  Superseded versions still
    hold the erased rows.  Those that ``lake`` wrote itself are removed at the end;
    the others are for their owner to delete and stay listed by
    ``retired_folders``.  Masked copies can't be searched for an id without their
    secret, so they are withdrawn and need publishing anew.
    """
    spark = lake.spark
    extracts = [(r["table_name"], r["load_date"]) for r in current_versions(lake).where("layer = 'bronze'").collect() if r["table_name"] in BANKING_TABLES]
    if ids is None:
        ids = customers_who_left(L.read_bronze(lake, "accounts", max(day for table, day in extracts if table == "accounts")))
    ids = cut_lineage(ids.select("customer_id").where("customer_id is not null").distinct())
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)

    def rewrite(extract) -> tuple[str, int, int]:
        table, load_date = extract
        rows = L.read_bronze(lake, table, load_date)
        marked = rows.select("customer_id").join(ids.withColumn("gone", F.lit(1)), "customer_id", "left")
        before, erased = marked.agg(F.count("*"), F.count("gone")).first()
        if erased:
            fmt = "json" if table == "fraud_events" else "csv"
            kept = rows.join(ids, "customer_id", "left_anti").select(rows.columns)
            lake.write(kept, "bronze", table, load_date, fmt=fmt, operation="ERASE", row_count=before - erased, text_compression="gzip")
        return table, before, erased

    with lake.transaction():
        counts = L.in_parallel(rewrite, extracts)
    rebuild_stale(lake)
    lake.remove_own(r["path"] for r in retired_folders(lake).collect())
    report = spark.createDataFrame([(table, before, erased, before - erased) for table, before, erased in counts], REPORT)
    return report.groupBy("table_name").agg(*[F.sum(c).alias(c) for c in report.columns[1:]])


def rebuild_stale(lake: L.Lake) -> None:
    """Rebuild silver for each load date whose bronze is newer, then gold if silver is newer."""
    versions = current_versions(lake).collect()

    def times(layer, load_date=None):
        return [v["committed_at"] for v in versions if v["layer"] == layer and load_date in (None, v["load_date"])]

    rebuilt = False
    for day in sorted({v["load_date"] for v in versions if v["layer"] == "silver"}):
        if times("bronze", day) and max(times("bronze", day)) > min(times("silver", day)):
            L.refresh_silver(lake.spark, lake, day)
            rebuilt = True
    if times("gold") and (rebuilt or max(times("silver")) > min(times("gold"))):
        latest = max(v["load_date"] for v in versions if v["layer"] == "gold")
        L.publish_gold(lake.spark, lake, latest, latest)


def retired_folders(lake: L.Lake) -> DataFrame:
    """``path`` of the versions that nothing reads any more, and of masked copies older than the gold tables."""
    current = current_versions(lake)
    gold = current.where("layer = 'gold'").agg(F.min("committed_at").alias("gold_at"))
    live = current.join(F.broadcast(gold), F.col("layer") == "masked", "left").where("gold_at is null or committed_at > gold_at")
    return lake.log().where(F.col("layer").isin(*LAYERS)).join(live.select("path"), "path", "left_anti").select("path").distinct()
