"""Lake jobs on a fresh lake per test: round trips, reruns, compaction,
history and incremental merges."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_same
from vaultline.operators import summaries
from vaultline.operators.silver import SILVER_KYC_SQL
from vaultline.plans import incremental
from vaultline.plans import lake as L
from vaultline.plans import queries as q
from vaultline.sources.raw import read_raw
from vaultline.sources.schemas import DATABASE_TABLES, LANDING_TABLES

D1, D2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)


@pytest.fixture
def lake(spark, scratch):
    return L.Lake(spark, os.path.join(scratch, f"lake-{uuid.uuid4().hex[:8]}"), schema=f"g{uuid.uuid4().hex[:6]}")


def _blank_to_null(df):
    return df.select([F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                      for c, t in df.dtypes])


def test_landing_round_trip(spark, sf_tiny, lake):
    rep = L.land_source_tables(spark, sf_tiny, lake, D2).collect()
    rep += L.land_landing_files(spark, sf_tiny, lake, D2).collect()
    assert {r["table_name"] for r in rep} == set(DATABASE_TABLES) | set(LANDING_TABLES)
    for r in rep:
        raw = read_raw(spark, sf_tiny, r["table_name"])
        back = L.read_bronze(lake, r["table_name"], D2)
        assert r["rows_written"] == raw.count()
        assert _blank_to_null(back).exceptAll(_blank_to_null(raw)).count() == 0
        assert _blank_to_null(raw).exceptAll(_blank_to_null(back)).count() == 0


def test_bronze_text_is_fully_quoted(spark, sf_tiny, lake):
    L.land_source_tables(spark, sf_tiny, lake, D2, tables=("customers",))
    path = lake.latest_path("bronze", "customers", D2)
    part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    with open(os.path.join(path, part)) as fh:
        header, first = fh.readline().strip(), fh.readline().strip()
    assert header.startswith('"customer_id","full_name"')
    assert first.startswith('"')


def test_silver_rerun_replaces_only_its_date(spark, sf_tiny, lake):
    a = L.refresh_silver(spark, lake, D1, source_dir=sf_tiny).collect()
    old_d1 = lake.latest_path("silver", "customers", D1)
    b = L.refresh_silver(spark, lake, D2, source_dir=sf_tiny).collect()
    c = L.refresh_silver(spark, lake, D2, source_dir=sf_tiny).collect()
    assert [tuple(r)[2:] for r in b] == [tuple(r)[2:] for r in c] == [tuple(r)[2:] for r in a]
    assert lake.latest_path("silver", "customers", D1) == old_d1
    for r in c:
        assert r["rows_out"] <= r["rows_in"]
    assert_same(L.read_silver(lake, "kyc", D2), sf_tiny, SILVER_KYC_SQL)


def test_publish_twice_compact_and_history(spark, sf_tiny, lake):
    L.refresh_silver(spark, lake, D2, source_dir=sf_tiny)
    first = L.publish_gold(spark, lake, D2, D2, max_records_per_file=50).collect()
    second = L.publish_gold(spark, lake, D2, D2, max_records_per_file=50).collect()
    assert first == second
    for r in second:
        assert spark.table(lake.qualified(r["table_name"])).count() == r["row_count"]
    before = spark.table(lake.qualified("fraud"))
    rep = L.compact_table(spark, lake, "fraud", target_bytes=1 << 20).collect()[0]
    assert rep["rows_before"] == rep["rows_after"]
    assert rep["files_after"] <= rep["files_before"] and rep["files_after"] == 1
    after = spark.table(lake.qualified("fraud"))
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0
    hist = L.table_history(lake).collect()
    fraud = [(r["version"], r["operation"]) for r in hist if r["table_name"] == "fraud"]
    assert fraud == [(2, "COMPACT"), (1, "WRITE"), (0, "WRITE")]
    assert [r["table_name"] for r in hist] == sorted(r["table_name"] for r in hist)
    # a new session-less reader sees the same history from storage
    assert L.table_history(L.Lake(spark, lake.root, lake.schema)).count() == len(hist)


def test_gold_matches_queries(spark, sf_tiny, lake):
    L.refresh_silver(spark, lake, D2, source_dir=sf_tiny)
    L.publish_gold(spark, lake, D2, D2)
    got = spark.table(lake.qualified("credit_card"))
    want = q.card_portfolio(spark, sf_tiny)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_merge_equals_full_summary(spark, sf_small, lake):
    raw = read_raw(spark, sf_small, "atm_pos")
    cut = F.lit(dt.date(2026, 1, 1))
    early = raw.where(F.col("transaction_date").isNull() | (F.col("transaction_date") < cut))
    late = raw.where(F.col("transaction_date") >= cut)
    incremental.merge_daily_transactions(spark, lake, early, D1)
    once = incremental.merge_daily_transactions(spark, lake, late, D2)
    assert_same(once, sf_small, summaries.DAILY_TRANSACTIONS_SQL)
    versions = lake.commits("state", incremental.STATE_TABLE).count()
    again = incremental.merge_daily_transactions(spark, lake, late, D2)
    assert lake.commits("state", incremental.STATE_TABLE).count() == versions
    assert again.exceptAll(once).count() == 0 and once.exceptAll(again).count() == 0


def test_customer_history_versions(spark):
    # made-up customer extracts for the test
    schema = "Customer_Id string, City string, Phone string"
    e1 = spark.createDataFrame([("C1", "Pune", "1"), ("C2", "Delhi", "2"), ("C3", None, "3")], schema)
    e2 = spark.createDataFrame([("C1", "Pune", "1"), ("C2", "Noida", "2"), ("C4", "Surat", "4")], schema)
    e3 = spark.createDataFrame([("C1", "Pune", "1"), ("C2", "Noida", "2"), ("C3", None, "3")], schema)
    h = incremental.customer_change_history(None, e1, D1)
    h = incremental.customer_change_history(h, e2, dt.date(2026, 7, 5))
    h = incremental.customer_change_history(h, e3, dt.date(2026, 7, 9))
    rows = sorted((r["Customer_Id"], r["City"], r["Valid_From"], r["Valid_To"], r["Is_Current"], r["Version"])
                  for r in h.collect())
    assert rows == [
        ("C1", "Pune", D1, None, True, 1),
        ("C2", "Delhi", D1, dt.date(2026, 7, 5), False, 1),
        ("C2", "Noida", dt.date(2026, 7, 5), None, True, 2),
        ("C3", None, D1, dt.date(2026, 7, 5), False, 1),
        ("C3", None, dt.date(2026, 7, 9), None, True, 2),
        ("C4", "Surat", dt.date(2026, 7, 5), dt.date(2026, 7, 9), False, 1),
    ]


def test_ingest_landing_reads_nested_folders(spark, sf_tiny, lake, scratch):
    from vaultline.sources import bronze
    raw = read_raw(spark, sf_tiny, "kyc")
    folder = os.path.join(scratch, f"landing-{uuid.uuid4().hex[:8]}")
    a, b = raw.randomSplit([1.0, 1.0], seed=1)
    bronze.write_delimited(a, os.path.join(folder, "2026", "07"))
    bronze.write_delimited(b, os.path.join(folder, "2026", "08", "late"))
    rep = L.ingest_landing(spark, folder, lake, "kyc", D2).collect()[0]
    assert rep["rows_written"] == raw.count()
    back = L.read_bronze(lake, "kyc", D2)
    assert _blank_to_null(back).exceptAll(_blank_to_null(raw)).count() == 0
    assert bronze.scan_csv(spark, lake.latest_path("bronze", "kyc", D2)).count() == raw.count()


def test_scan_gold_registers_from_the_log(spark, sf_tiny, lake):
    L.refresh_silver(spark, lake, D2, source_dir=sf_tiny)
    L.publish_gold(spark, lake, D2, D2)
    fresh = L.Lake(spark, lake.root, schema=f"h{uuid.uuid4().hex[:6]}")
    assert L.scan_gold(fresh, "kyc").count() == L.scan_gold(lake, "kyc").count()


def test_failed_job_commits_nothing(spark, sf_tiny, lake):
    L.refresh_silver(spark, lake, D2, source_dir=sf_tiny)
    before = lake.log().count()
    good = read_raw(spark, sf_tiny, "customers")
    bad = good.withColumn("customer_id", F.raise_error(F.lit("disk lost")))
    with pytest.raises(Exception):
        with lake.transaction():
            lake.write(good, "bronze", "customers", D2, fmt="csv")
            lake.write(bad, "bronze", "accounts", D2, fmt="csv")
    assert lake.log().count() == before
    assert lake.latest("bronze", "customers", D2) is None


def test_daily_batch_resumes_after_failure(spark, sf_tiny, lake, scratch):
    # a source folder missing the market documents makes the landing stage fail
    broken = os.path.join(scratch, f"broken-{uuid.uuid4().hex[:8]}")
    os.makedirs(broken)
    for t in DATABASE_TABLES + LANDING_TABLES:
        os.symlink(os.path.join(sf_tiny, f"{t}.parquet"), os.path.join(broken, f"{t}.parquet"))
    with pytest.raises(Exception):
        L.daily_batch_run(spark, broken, lake, D2, D2)
    assert lake.latest("silver", "customers", D2) is None
    first = L.daily_batch_run(spark, sf_tiny, lake, D2, D2).collect()
    again = L.daily_batch_run(spark, sf_tiny, lake, D2, D2).collect()
    clean = L.daily_batch_run(spark, sf_tiny, L.Lake(spark, lake.root + "-clean", lake.schema + "c"), D2, D2).collect()
    assert first == again == clean
    stages = {r["stage"] for r in first}
    assert stages == {"bronze", "silver", "gold"} and len(first) == 9 + 8 + 8


def test_register_leaves_existing_tables_alone(spark, sf_tiny, lake):
    L.refresh_silver(spark, lake, D2, source_dir=sf_tiny)
    L.publish_gold(spark, lake, D2, D2)
    first = lake.latest_path("gold", "kyc")
    L.publish_gold(spark, lake, D2, D2)
    fresh = L.Lake(spark, lake.root, schema=f"r{uuid.uuid4().hex[:6]}")
    fresh.point_catalog("kyc", first)
    rows = {r["table_name"]: r["row_count"] for r in L.register_gold_tables(spark, fresh).collect()}
    again = {r["table_name"]: r["row_count"] for r in L.register_gold_tables(spark, fresh).collect()}
    assert rows == again and len(rows) == 8
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {fresh.qualified('kyc')}").where("col_name = 'Location'").collect()
    assert location[0]["data_type"].rstrip("/").endswith(os.path.basename(first))


def test_incremental_merge_touches_only_new_months(spark, sf_small, lake):
    raw = read_raw(spark, sf_small, "atm_pos").where(F.col("transaction_date").isNotNull())
    incremental.merge_daily_transactions(spark, lake, raw, D1)
    before = incremental.current_parts(spark, lake)
    # one made-up transaction in a month of its own, plus a replay of an old one
    extra = spark.createDataFrame(
        [("TXN-NEW-1", "CUST1", "POS_PURCHASE", 10, dt.date(2030, 1, 5), "1:1", None, None, None, None,
          "X", "Y", "00", 5, "POS")], raw.schema).unionByName(raw.limit(1))
    after_df = incremental.merge_daily_transactions(spark, lake, extra, D2)
    after = incremental.current_parts(spark, lake)
    assert set(after) == set(before) | {"2030-01"}
    assert all(after[m] == before[m] for m in before)
    # rows of a merge that never committed stay invisible
    stray = after_df.limit(1).withColumns({"Amount_Sum": F.lit(1).cast("long"), "Amount_Count": F.lit(1).cast("long"),
                                           incremental.MONTH: F.lit("2030-01"), incremental.MERGE: F.lit("v-unfinished")})
    stray.write.mode("append").partitionBy(incremental.MONTH, incremental.MERGE).parquet(
        os.path.join(lake.root, "state", incremental.STATE_TABLE, "summary"))
    assert incremental.current_summary(spark, lake).count() == after_df.count()
    assert after_df.where(F.col("Customer_Id") == "CUST1").where(F.col("Transaction_Date") == dt.date(2030, 1, 5)) \
        .select("Daily_Transaction_Count").collect()[0][0] == 1


def test_jobs_commit_at_the_same_time(spark, lake):
    """Several writers with lakes of their own on one root: no error, no lost commit, no repeated version."""
    def write(i):
        own = L.Lake(spark, lake.root, lake.schema)
        for j in range(3):
            own.write(spark.range(i + j), "silver", "shared", D1)

    L.in_parallel(write, range(4))
    versions = [r["version"] for r in lake.commits("silver", "shared").collect()]
    assert versions == list(range(11, -1, -1))
