"""Customers over time, cards in two cities, spread risk, activity in periods, clustered files and changing extracts, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vaultline.operators import active_periods, history, risk_spread
from vaultline.plans import changing_extracts, clustering
from vaultline.plans.lake import Lake
from vaultline.session import fresh_folder
from vaultline.sources.bronze import write_delimited

D = dt.date


def test_the_best_valid_document_of_each_day(spark):
    days = [D(2026, 1, 1), D(2026, 1, 15), D(2026, 2, 10), D(2026, 3, 31), D(2026, 4, 1), D(2026, 12, 31)]
    sales = spark.createDataFrame([(str(i), "A", d) for i, d in enumerate(days)] + [("9", "B", days[0]), ("0", "A", days[0])], "transaction_id string, customer_id string, transaction_date date")
    kyc = spark.createDataFrame([
        ("old", "A", "2020-01-01", "2026-12-31"), ("short", "A", "2026-01-15", "2026-02-10"), ("tie", "A", "2026-01-15", "2026-02-10"),
        ("later", "A", "2026-02-01", "2026-03-31"), ("bad", "A", "2026-01-01 ", "2030-01-01"), (None, "A", "2026-01-01", "2030-01-01"), ("never", "A", "2026-05-01", "2026-04-01"),
    ], "kyc_id string, customer_id string, issue_date string, expiry_date string")
    accounts = spark.createDataFrame([("1", "A", days[1]), ("1", "A", days[2]), ("2", "A", days[4]), ("3", "B", None)], "account_no string, customer_id string, account_open_date date")
    loans = spark.createDataFrame([("1", "A", 10, days[3]), ("1", "A", 10, days[3]), ("2", "A", None, days[3])], "loan_id string, customer_id string, loan_amount int, disbursement_date date")
    rows = history.customer_state_at_transaction({"own": sales, "other": sales.limit(0)}, kyc, accounts, loans).orderBy("Transaction_Id").collect()
    assert [tuple(r)[4:5] + tuple(r)[6:] for r in rows] == [
        ("old", 0, 0, 0), ("tie", 1, 0, 0), ("later", 1, 0, 0), ("later", 1, 2, 10), ("old", 2, 2, 10), ("old", 2, 2, 10), (None, 0, 0, 0)]


def test_cards_in_two_cities(spark):
    schema = "Transaction_Id string, Customer_Id string, Transaction_Type string, Transaction_Date date, Transaction_Time string, City string"
    day, kind = D(2026, 1, 1), "POS Purchase"
    own = spark.createDataFrame([
        ("1", "A", kind, day, "23:30", "Town"), ("2", "A", kind, D(2026, 1, 2), "0:30:00.7", "Port"), ("3", "A", kind, D(2026, 1, 2), "0:30:01", " town"),
        ("4", "A", "Transfer", day, "23:31", "Port"), ("5", "A", kind, day, "x", "Port"), ("6", "B", kind, day, "23:30", "Port"), ("7", "A", kind, day, "23:30", " ")], schema)
    partner = spark.createDataFrame([("0", "B", kind, day, "23:30", "Town")], schema)
    rows = history.card_in_two_cities({"own": own, "partner": partner}).collect()
    assert {(r["First_Source"], r["First_Transaction_Id"], r["Second_Source"], r["Second_Transaction_Id"]) for r in rows} == {
        ("own", "1", "own", "2"), ("own", "2", "own", "3"), ("own", "6", "partner", "0")} and len(rows) == 3


def test_risk_spreads_over_shared_marks(spark):
    events = spark.createDataFrame([
        ("A", 100, "d", None), ("A", 80, "own", None), ("B", 0, "d", "i"), ("C", None, None, "i"), ("D", 50, None, None), (None, 99, "d", "i")],
        "customer_id string, fraud_score long, device_id string, ip string")
    got = {r[0]: (r[1], r[2]) for r in risk_spread.spread_fraud_risk(events).collect()}
    x = {"A": 90.0, "B": 0.0, "C": 0.0, "D": 50.0}
    for _ in range(100):
        d, i = (x["A"] + x["B"]) / 2, (x["B"] + x["C"]) / 2
        x = {"A": 45 + (d + x["A"]) / 4, "B": (d + i) / 4, "C": i / 2, "D": 50.0}
    assert {c: own for c, (own, _) in got.items()} == {"A": 90.0, "B": 0.0, "C": 0.0, "D": 50.0}
    assert {c: score for c, (_, score) in got.items()} == pytest.approx(x, rel=1e-3)
    assert risk_spread.spread_fraud_risk(events.limit(0)).count() == 0


def test_any_period_from_daily_summaries(spark, scratch):
    folder = fresh_folder(scratch, "active")
    activity = [(f"c{i * k % 37}", D(2026, 1, 1) + dt.timedelta(days=i)) for i in range(0, 60, 2) for k in range(4)] + [(None, D(2026, 1, 1)), ("x", None)]
    for part in (activity[:50], activity[50:], activity[:10]):
        active_periods.add_active_days(spark.createDataFrame(part, "customer_id string, day date"), folder)

    def exact(end, days):
        return len({c for c, day in activity if c and day and end - dt.timedelta(days=days) < day <= end})

    rows = active_periods.active_customers(spark, folder).collect()
    assert len(rows) == 30 * 4 and all(r[2] == exact(r[0], r[1]) for r in rows)
    asked = [(D(2026, 2, 3), n) for n in (1, 2, 3, 5, 8, 31, 33, 400)] + [(D(2027, 1, 1), 3)]
    rows = active_periods.active_customers(spark, folder, spark.createDataFrame(asked, "Period_End date, Days int")).collect()
    assert {tuple(r) for r in rows} == {(end, n, exact(end, n)) for end, n in asked}


@pytest.mark.parametrize("hot", [False, True])
def test_clustered_files_are_even_and_few_for_a_lookup(spark, scratch, hot):
    rows = spark.range(20_000).select(
        F.col("id").cast("string").alias("Transaction_Id"), F.when((F.col("id") % 3 == 0) & F.lit(hot), "hot").otherwise(F.concat(F.lit("c"), F.xxhash64("id") % 500)).alias("Customer_Id"),
        F.when((F.col("id") % 5 == 0) & F.lit(hot), F.lit(D(2026, 1, 1))).otherwise(F.date_add(F.lit(D(2025, 1, 1)), (F.xxhash64("id", F.lit(2)) % 300).cast("int"))).alias("Transaction_Date"))
    lake = Lake(spark, fresh_folder(scratch, "clustered"))
    stored = clustering.read_clustered(lake, clustering.cluster_transactions(lake, rows, D(2026, 7, 2), files=36), rows)
    assert stored.exceptAll(rows).isEmpty() and stored.count() == 20_000
    files = clustering.file_ranges(stored).collect()
    assert 18 <= len(files) <= 72 and max(r["Rows"] for r in files) <= 3 * -(-20_000 // len(files))
    for column, low, high in (("Customer_Id", 2, 3), ("Transaction_Date", 4, 5)):
        values = [r[0] for r in rows.select(column).distinct().collect()]
        assert sum(f[low] <= v <= f[high] for f in files for v in values) / len(values) <= 3 * len(files) ** 0.5


def test_extracts_with_changing_columns(spark, scratch):
    lake = Lake(spark, fresh_folder(scratch, "extracts"))
    odd = ' a "quoted", line\nbreak \\ é '

    def land(day, rows, columns):
        folder = fresh_folder(scratch, "incoming")
        write_delimited(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), folder)
        return changing_extracts.land_extract(lake, "things", folder, day)

    assert land(D(2026, 1, 1), [("1", odd), ("2", "")], ["id", "note"]) == 2
    land(D(2026, 1, 2), [("wrong", "x")], ["ID", "extra"])
    land(D(2026, 1, 2), [("x", "3"), (None, "3")], ["extra", "ID"])
    land(D(2026, 1, 3), [("4", "n")], ["id", "Note"])
    table = changing_extracts.read_extracts(lake, "things")
    assert table.columns == ["load_date", "id", "note", "extra"]
    assert sorted((tuple(r)[1:] for r in table.collect()), key=repr) == sorted([("1", odd, None), ("2", None, None), ("3", None, "x"), ("3", None, None), ("4", "n", None)], key=repr)
    assert [tuple(r)[1:] for r in changing_extracts.column_changes(lake, "things").orderBy("load_date").collect()] == [(["id", "note"], []), (["extra"], ["note"]), ([], ["extra"])]
