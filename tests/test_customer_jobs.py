"""Identities, repayment schedules, forecasts, masking, erasure and takeover alerts on made-up rows."""

import datetime as dt
import hashlib
import hmac
import os

from pyspark.sql import functions as F

from vaultline.operators import forecast, identity, repayments
from vaultline.plans import erasure, lake as L, masking
from vaultline.session import fresh_folder, path_exists
from vaultline.sources.schemas import BANKING_TABLES, GOLD_NAMES, SILVER_NAMES
from vaultline.streaming import takeover

D = dt.date
DAY = D(2026, 7, 2)


def test_people_are_linked_through_any_shared_key(spark):
    people = spark.createDataFrame([
        ("A", "Ann  Lee ", D(1990, 1, 1), "+1 (234) 567-8901x", None), ("B", "ann lee", D(1990, 1, 1), "555", "b@x.example"),
        ("C", "Cy", None, None, " B@X.example "), ("D", "Cy", None, "555", " "), ("E", " ", D(1990, 1, 1), None, " "),
        ("F", None, None, "2345678901", None), ("F", None, None, None, None), ("G", None, None, None, None),
    ], "customer_id string, full_name string, dob date, phone string, email string")
    papers = spark.createDataFrame([
        ("D", "Passport", "ab123456"), ("G", "passport ", " AB123456"), ("E", "Passport", "1234567"), ("A", "Passport", "1234567"),
        ("nobody", "Passport", "ab123456"), ("E", None, "ab123456"),
    ], "customer_id string, document_type string, document_number string")
    found = {r[0]: tuple(r)[1:] for r in identity.resolve_customer_identities(people, papers).collect()}
    # the last ten digits of A's phone number are F's
    assert found == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "F": ("A", 4), "D": ("D", 2), "G": ("D", 2), "E": ("E", 1)}


def test_instalments_keep_the_day_of_the_first_one(spark):
    loans = spark.createDataFrame([
        # 31 January, 28 February, 31 March; matures on 31 March
        ("Active", D(2026, 1, 31), D(2025, 3, 31), 12, 10.0, "Monthly"),
        # the second would fall on 15 April, after maturity on 14 April
        ("Active", D(2026, 1, 15), D(2025, 4, 14), 12, 5.0, "Quarterly"),
        ("Active", D(2026, 5, 1), D(2025, 4, 14), 12, 7.0, "Monthly"), ("Closed", D(2026, 1, 1), D(2025, 4, 14), 12, 7.0, "Monthly"),
        ("Active", None, D(2025, 4, 14), 12, 7.0, "Monthly"), ("Active", D(2026, 1, 1), D(2025, 4, 14), 12, None, "Monthly"),
    ], "Loan_Status string, Next_Due_Date date, Disbursement_Date date, Loan_Tenure_Months int, EMI_Amount double, Payment_Frequency string")
    rows = repayments.loan_repayment_calendar(loans).orderBy("Due_Month").collect()
    assert [tuple(r) for r in rows] == [(D(2026, 1, 1), 2, 15.0), (D(2026, 2, 1), 1, 10.0), (D(2026, 3, 1), 1, 10.0)]


def test_forecast_follows_weekdays_and_ignores_the_month_itself(spark):
    def daily(june):
        days = [D(2025, 9, 1) + dt.timedelta(days=i) for i in range(303)]
        rows = [("Town", d, (900 if d.weekday() == 4 else 100) if d < D(2026, 6, 1) else june) for d in days]
        return spark.createDataFrame([*rows, ("New", D(2026, 6, 2), 5), (None, D(2026, 5, 2), 5), ("Quiet", D(2024, 1, 1), 5)],
                                     "City string, Transaction_Date date, Total_ATM_Withdrawals long")

    first, second = ({(r[0], r[1]): r for r in forecast.atm_cash_forecast(daily(n), D(2026, 6, 1)).collect()} for n in (1, 10**6))
    assert {city for city, _ in first} == {"Town", "Quiet"} and len(first) == 60
    assert all(first[k]["Forecast_Amount"] == second[k]["Forecast_Amount"] >= 0 for k in first)
    assert second["Town", D(2026, 6, 3)]["Actual_Amount"] == 10**6
    assert 800 < first["Town", D(2026, 6, 5)]["Forecast_Amount"] < 1000 and 80 < first["Town", D(2026, 6, 3)]["Forecast_Amount"] < 130
    assert first["Quiet", D(2026, 6, 3)]["Forecast_Amount"] == 0


def small_lake(spark, scratch, source):
    lake = L.Lake(spark, fresh_folder(scratch, "lake"), "customer_jobs")
    L.land_source_tables(spark, source, lake, DAY)
    L.land_landing_files(spark, source, lake, DAY)
    L.refresh_silver(spark, lake, DAY)
    L.publish_gold(spark, lake, DAY, DAY)
    return lake


def test_masked_tables_join_without_naming_customers(spark, scratch, odd_dir):
    lake, secret = small_lake(spark, scratch, odd_dir), b"made up for this test"
    customers = masking.publish_masked_gold(spark, lake, secret)
    gold = spark.read.parquet(lake.latest_path("gold", "customer"))
    expected = {hmac.new(secret, r[0].encode(), hashlib.sha256).hexdigest() for r in gold.select("Customer_Id").distinct().collect()}
    assert {r[0] for r in customers.select("Customer_Key").collect()} == expected
    for name in GOLD_NAMES.values():
        masked, original = spark.table(f"customer_jobs_masked.{name}"), spark.read.parquet(lake.latest_path("gold", name))
        assert not {"Customer_Id", *masking.IDENTIFYING} & set(masked.columns) and masked.count() == original.count()
        assert masked.where("Customer_Key is null").count() == original.where("Customer_Id is null").count()
        same = [c for c in masked.columns if c != "Customer_Key"]
        assert masked.select(same).exceptAll(original.select(same)).isEmpty()
    plan = masking.mask_customers(gold, masking.secret_row(spark, secret))
    text = plan._jdf.queryExecution().toString()
    assert secret.decode() not in text and bytes(b ^ 0x36 for b in secret).hex().upper() not in text.upper()
    other = masking.publish_masked_gold(spark, lake, b"another")
    assert other.join(customers, "Customer_Key").isEmpty()


def test_erased_customers_are_in_no_layer_and_no_file(spark, scratch, odd_dir, monkeypatch):
    lake = small_lake(spark, scratch, odd_dir)
    L.land_source_tables(spark, odd_dir, lake, D(2026, 7, 1), tables=("accounts",))
    before = {t: L.read_bronze(lake, t, DAY).cache() for t in BANKING_TABLES}
    assert all(df.count() for df in before.values())
    left = erasure.customers_who_left(before["accounts"])
    ids = {r[0] for r in left.collect()}
    statuses = {}
    for r in before["accounts"].collect():
        statuses.setdefault(r["customer_id"], []).append(r["account_status"])
    assert ids == {c for c, all_of in statuses.items() if c is not None and set(all_of) == {"Closed"}} and ids

    # the first run stops after bronze is rewritten
    with monkeypatch.context() as m:
        m.setattr(erasure, "rebuild_stale", lambda lake: 1 / 0)
        try:
            erasure.erase_customers(lake)
        except ZeroDivisionError:
            pass
    report = {r["table_name"]: r for r in erasure.erase_customers(lake).collect()}
    assert set(report) == set(BANKING_TABLES) and all(r["rows_erased"] == 0 and r["rows_before"] == r["rows_after"] for r in report.values())

    for t in BANKING_TABLES:
        bronze = L.read_bronze(lake, t, DAY)
        kept = [r for r in before[t].collect() if r["customer_id"] not in ids]
        assert sorted(map(repr, bronze.collect())) == sorted(map(repr, kept))
        for layer, name in (("silver", SILVER_NAMES[t]), ("gold", GOLD_NAMES[t])):
            table = spark.read.parquet(lake.latest_path(layer, name))
            assert table.where(F.col("Customer_Id").isin(*ids)).isEmpty()
    assert L.read_bronze(lake, "accounts", D(2026, 7, 1)).where(F.col("customer_id").isin(*ids)).isEmpty()
    retired = [r["path"] for r in erasure.retired_folders(lake).collect()]
    assert retired and not any(path_exists(spark, path) for path in retired)


def test_versions_of_other_runs_are_listed_but_not_removed(spark, scratch, odd_dir):
    lake = small_lake(spark, scratch, odd_dir)
    old = lake.latest_path("bronze", "accounts", DAY)
    erasure.erase_customers(L.Lake(spark, lake.root, lake.schema))
    assert path_exists(spark, old) and old in {r["path"] for r in erasure.retired_folders(lake).collect()}


def test_erasing_moves_no_rows_and_writes_compressed_text(spark, scratch, odd_dir, monkeypatch):
    lake, plans = small_lake(spark, scratch, odd_dir), []
    write = L.Lake.write

    def recorded(self, df, layer, *args, **kwargs):
        if layer == "bronze":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, df, layer, *args, **kwargs)

    monkeypatch.setattr(L.Lake, "write", recorded)
    # without this setting, Spark broadcasts so small a table by itself
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        erasure.erase_customers(lake)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert plans and not any("hashpartitioning" in plan for plan in plans)
    for table in ("accounts", "fraud_events"):
        files = [f for f in os.listdir(lake.latest_path("bronze", table, DAY)) if f.startswith("part-")]
        assert files and all(f.endswith(".gz") for f in files)


def test_takeover_alerts_wait_for_both_sides(spark, scratch):
    root = fresh_folder(scratch, "takeover")
    fraud = "event_id string, customer_id string, transaction_id string, amount bigint, device_id string, ip string, fraud_score bigint, timestamp string, event_type string"
    logs = ", ".join(f"{c} string" for c in (
        "log_id", "customer_id", "session_id", "login_time", "logout_time", "ip_address", "device_type", "os", "browser", "action_type", "status", "city", "failure_reason"))

    def add(feed, number, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, feed, f"part-{number}"))

    def event(i, customer, time, score=90):
        return (i, customer, None, 1, None, None, score, time, None)

    def login(i, customer, time, status=" failed "):
        return (i, customer, None, time, None, None, None, None, None, None, status, None, None)

    def run():
        rows = takeover.takeover_alerts(spark, {t: os.path.join(root, t, "*") for t in ("own", "partner")}, os.path.join(root, "logins", "*"),
                                        os.path.join(root, "out"), os.path.join(root, "checkpoint")).collect()
        return {(r["Source_Table"], r["Event_Id"]): (r["Failed_Logins"], r["Last_Failed_Login"].strftime("%H:%M:%S")) for r in rows}

    add("own", 1, [event("1", "A", "2026-01-01 10:00:00"), event("2", "A", "2026-01-01 10:00:00", 79), event("3", None, "2026-01-01 10:00:00")], fraud)
    add("partner", 1, [event("1", "B", "2026-01-02 00:30:00")], fraud)
    add("logins", 1, [login("1", "B", "2026-01-01 23:30:00"), login("2", "B", "2026-01-01 23:29:59"), login("3", "A", "2026-01-01 10:00:01")], logs)
    assert run() == {("partner", "1"): (1, "23:30:00")}
    # days later come a replay, an early login of A twice, and another event of B
    add("own", 2, [event("1", "A", "2026-01-01 10:00:00"), event("4", "B", "2026-01-01 23:45:00")], fraud)
    add("logins", 2, [login("4", "A", "2026-01-01 09:00:00"), login("4", "A", "2026-01-01 09:00:00"), login("5", "A", "2026-01-01 09:30:00", "SUCCESS")], logs)
    expected = {("partner", "1"): (1, "23:30:00"), ("own", "1"): (1, "09:00:00"), ("own", "4"): (2, "23:30:00")}
    assert run() == expected and run() == expected
