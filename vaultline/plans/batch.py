"""Lake jobs for the session's lake, as functions of (spark, source_dir).

The lake lives under ``spark.vaultline.lake.root`` (else the SQL warehouse
folder), gold tables in catalog schema ``gold``; the load and snapshot dates
default to the extracts' snapshot date.  Every job only adds committed
versions, so running one again gives the same result.

Besides the pipeline stages, the silver tables, the landing-file validation
and the market flattening are offered here in the form that also saves
their output to the lake (silver snapshot, quarantine table, bronze market
folder) and returns it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vaultline.functions.rules import DEFAULT_SNAPSHOT_DATE
from vaultline.operators.silver import silver_table
from vaultline.plans import lake as L
from vaultline.plans import clustering, masking
from vaultline.sources import market
from vaultline.sources.raw import read_raw
from vaultline.sources.schemas import SILVER_NAMES

LOAD_DATE = DEFAULT_SNAPSHOT_DATE


def land_source_tables(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    return L.land_source_tables(spark, source_dir, L.Lake.for_session(spark), load_date)


def land_landing_files(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    return L.land_landing_files(spark, source_dir, L.Lake.for_session(spark), load_date)


def refresh_silver(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    return L.refresh_silver(spark, L.Lake.for_session(spark), load_date, source_dir=source_dir)


def publish_gold(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Refresh silver from ``source_dir`` for the date, then publish gold from it."""
    lake = L.Lake.for_session(spark)
    L.refresh_silver(spark, lake, load_date, source_dir=source_dir)
    return L.publish_gold(spark, lake, load_date, load_date)


def register_gold_tables(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Publish the gold folders from ``source_dir`` for the date, then make
    sure schema gold and a catalog table over each folder exist (tables
    already in the catalog are left as they are) and count rows through them."""
    lake = L.Lake.for_session(spark)
    L.refresh_silver(spark, lake, load_date, source_dir=source_dir)
    L.publish_gold(spark, lake, load_date, load_date)
    return L.register_gold_tables(spark, lake)


def publish_masked_gold(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE, secret: bytes | None = None) -> DataFrame:
    """Publish gold from ``source_dir`` for the date, then its masked copy; returns the masked customers."""
    lake = L.Lake.for_session(spark)
    L.refresh_silver(spark, lake, load_date, source_dir=source_dir)
    L.publish_gold(spark, lake, load_date, load_date)
    return masking.publish_masked_gold(spark, lake, secret)


def cluster_transactions(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE, files: int = 64) -> DataFrame:
    """Store the cleaned transactions by customer and date; returns what each file holds."""
    lake = L.Lake.for_session(spark)
    rows = silver_table(read_raw(spark, source_dir, "atm_pos"), "atm_pos")
    return clustering.file_ranges(clustering.read_clustered(lake, clustering.cluster_transactions(lake, rows, load_date, files), rows))


def daily_batch_run(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    return L.daily_batch_run(spark, source_dir, L.Lake.for_session(spark), load_date, load_date)


def validate_landing_files(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Failing values of the landing files, saved as the quarantine table for the date."""
    return L.write_quarantine(spark, source_dir, L.Lake.for_session(spark), load_date)


def flatten_market_quotes(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Market quotes flattened to rows and landed in the dated bronze market folder."""
    L.land_market_quotes(spark, source_dir, L.Lake.for_session(spark), load_date)
    return market.flatten_market_quotes(read_raw(spark, source_dir, "market_quotes"))


def save_silver(spark: SparkSession, source_dir: str, table: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """One silver table rebuilt from the raw table, saved as the snapshot for
    ``load_date``; returns the saved snapshot."""
    lake = L.Lake.for_session(spark)
    with lake.transaction():
        path, _ = lake.write(silver_table(read_raw(spark, source_dir, table), table), "silver",
                             SILVER_NAMES[table], load_date)
    return spark.read.parquet(path)


def silver_customers(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    return save_silver(spark, source_dir, "customers", load_date)


def silver_accounts(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    return save_silver(spark, source_dir, "accounts", load_date)


def silver_transactions(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    return save_silver(spark, source_dir, "atm_pos", load_date)


def silver_cards(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    return save_silver(spark, source_dir, "credit_card", load_date)


def silver_loans(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    return save_silver(spark, source_dir, "loans", load_date)


def silver_kyc(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    return save_silver(spark, source_dir, "kyc", load_date)


def silver_sessions(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    return save_silver(spark, source_dir, "digital_logs", load_date)


def silver_fraud(spark: SparkSession, source_dir: str, load_date: dt.date = LOAD_DATE) -> DataFrame:
    return save_silver(spark, source_dir, "fraud_events", load_date)
