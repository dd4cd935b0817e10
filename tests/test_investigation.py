"""Reports for fraud investigators, with expected values worked out by hand on made-up rows."""

import datetime as dt

from vaultline.operators.analytics import transaction_amount_anomalies
from vaultline.operators.graph import shared_device_report
from vaultline.sources.schemas import RAW_SCHEMAS


def test_amounts_above_three_times_the_mean(spark):
    day = dt.date(2025, 6, 1)
    rows = [("a", f"h{i}", "C1", day + dt.timedelta(i), 100) for i in range(5)]
    rows += [
        ("b", "exact", "C1", day + dt.timedelta(10), 300), ("b", "above", "C1", day + dt.timedelta(10), 301),
        ("a", "reversal", "C1", day + dt.timedelta(3), -900), ("a", "few", "C1", day + dt.timedelta(4), 5000),
        ("a", "old", "C1", day + dt.timedelta(200), 9999), ("a", "other", None, day, 9999),
    ]
    rows[8] = ("a", "few", "C2", day + dt.timedelta(4), 5000)
    txn = spark.createDataFrame(rows, "Source_Table string, Transaction_Id string, Customer_Id string, Transaction_Date date, Amount int")
    assert [tuple(r) for r in transaction_amount_anomalies(txn).collect()] == [("b", "above", "C1", day + dt.timedelta(10), 301, 5, 100.0)]


def test_devices_and_their_rings(spark):
    def event(i, customer, device, amount, time):
        return (i, customer, None, amount, device, None, 50, time, None)

    rows = [
        event("e1", "A", "d1", 10, "2025-01-01 10:00:00"), event("e1", "A", "d1", 10, "2025-01-01 10:00:00"),
        event("e2", "B", "d1", None, "soon"), event("e3", "B", "d2", 5, "2025-01-02 00:00:00"),
        event("e4", None, "d3", 7, "2025-01-03 00:00:00"), event("e5", "C", None, 7, "2025-01-03 00:00:00"),
    ]
    got = {r["Device_Id"]: (r["Customers"], r["Events"], r["Total_Amount"], str(r["First_Event"]), r["Links_Ring"], r["Ring_Id"])
           for r in shared_device_report(spark.createDataFrame(rows, RAW_SCHEMAS["fraud_events"])).collect()}
    assert got == {
        "d1": (2, 2, 10, "2025-01-01 10:00:00", True, "A"), "d2": (1, 1, 5, "2025-01-02 00:00:00", False, "A"),
        "d3": (0, 1, 7, "2025-01-03 00:00:00", False, None),
    }
