"""Boundary cases of the cleaning and enrichment rules on rows built here:
below, at and above each threshold, and null."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultline.functions.columns import hour_of_time_text, readable_label, strict_date, strict_utc_timestamp, title_case
from vaultline.operators import enrich, summaries
from vaultline.operators.cleaning import dedup_by_key, gender_from_first_name
from vaultline.functions.rules import FEMALE_FIRST_NAMES, MALE_FIRST_NAMES

AS_OF = dt.date(2026, 7, 2)


def one_col(spark, values, typ, fn):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_title_case_and_labels(spark):
    vals = ["ATM_WITHDRAWAL", "atm_withdrawal", "POS_PURCHASE", "POSTAL", "PAN", "OCR", "NATIONAL_ID", "y", None, "a-b c"]
    assert one_col(spark, vals, "string", title_case) == [
        "Atm_withdrawal", "Atm_withdrawal", "Pos_purchase", "Postal", "Pan", "Ocr", "National_id", "Y", None, "A-b C"]
    assert one_col(spark, vals[:4] + ["UPI_TRANSFER"], "string", readable_label) == [
        "ATM Withdrawal", "ATM Withdrawal", "POS Purchase", "POStal", "Upi Transfer"]


def test_strict_parsing(spark):
    dates = ["2024-02-29", "2023-02-29", "2024-1-05", "05/01/2024", "2024-01-05 10:00:00", "", None]
    assert one_col(spark, dates, "string", strict_date) == [dt.date(2024, 2, 29), None, None, None, None, None, None]
    ts = ["2025-03-04 05:06:07", "2025-03-04 25:00:00", "2025-03-04T05:06:07", "2025-03-04", None]
    got = one_col(spark, ts, "string", lambda c: F.unix_timestamp(strict_utc_timestamp(c)))
    assert got == [int(dt.datetime(2025, 3, 4, 5, 6, 7, tzinfo=dt.timezone.utc).timestamp()), None, None, None, None]
    times = ["7:5", "07:05:00.0000000", "23:59", "24:00", "12:60", "noon", None, "9:30:15"]
    assert one_col(spark, times, "string", hour_of_time_text) == [7, 7, 23, None, None, None, None, 9]


def test_gender_from_first_name(spark):
    # made-up customer names for the test
    rows = [("Aarav Shah", "F"), ("Priya Rao", "M"), ("Zed Roe", "U"), ("aarav shah", "M"), (" Aarav", "F"),
            (None, "F"), ("Kiara", None)]
    df = spark.createDataFrame(rows, "name string, gender string")
    got = [r[0] for r in df.select(gender_from_first_name("name", "gender", MALE_FIRST_NAMES, FEMALE_FIRST_NAMES)).collect()]
    assert got == ["Male", "Female", "U", "M", "F", "F", "Female"]
    off = [r[0] for r in df.select(gender_from_first_name("name", "gender", [], [])).collect()]
    assert off == [g for _, g in rows]


def test_dedup_keeps_one_row_per_key(spark):
    # made-up rows for the test: repeats, differing rows of one key, null keys
    rows = [("k1", 2, "b"), ("k1", 1, "z"), ("k1", 1, "z"), (None, 5, "x"), (None, 4, None), ("k2", None, "a")]
    df = spark.createDataFrame(rows, "k string, a int, b string")
    got = sorted(dedup_by_key(df, "k").collect(), key=lambda r: (r.k is None, r.k or ""))
    assert [tuple(r) for r in got] == [("k1", 1, "z"), ("k2", None, "a"), (None, 4, None)]
    assert dedup_by_key(df.limit(0), "k").count() == 0
    assert dedup_by_key(dedup_by_key(df, "k"), "k").count() == 3


def test_account_bands(spark):
    rows = [(499999, 680), (500000, 681), (500001, 699), (999999, 700), (1000000, 730), (1200000, 731),
            (1200001, 749), (1000000, 750), (None, 770), (700000, 771), (700000, 790), (700000, 791), (700000, None)]
    df = spark.createDataFrame([(f"A{i}", None, None if d is None else Decimal(d), s, None)
                                for i, (d, s) in enumerate(rows)],
                               "Account_Number string, Nominee_Name string, Annual_Income decimal(18,2), "
                               "Credit_Score int, Account_Open_Date date")
    out = enrich.enrich_accounts(df, AS_OF).collect()
    assert [r.Income_Category for r in out] == [
        "Low Income", "Low Income", "Medium Income", "Medium Income", "Medium Income", "Medium Income",
        "High Income", "Medium Income", None, "Medium Income", "Medium Income", "Medium Income", "Medium Income"]
    assert [r.Customer_Segment for r in out] == [
        "Regular", "Regular", "Regular", "Gold", "Regular", "Regular", "Regular", "Premium", "Regular", "Gold",
        "Gold", "Gold", "Regular"]
    assert [r.Credit_Score_Category for r in out] == [
        "Poor", "Average", "Average", "Average", "Average", "Fair", "Fair", "Fair", "Fair", "Good", "Good",
        "Excellent", None]
    nominee = spark.createDataFrame([(None,), ("",), ("   ",), (" A ",)], "Nominee_Name string").withColumns(
        {"Annual_Income": F.lit(None).cast("decimal(18,2)"), "Credit_Score": F.lit(None).cast("int"),
         "Account_Open_Date": F.lit(None).cast("date")})
    assert [r.Has_Nominee_Flag for r in enrich.enrich_accounts(nominee, AS_OF).collect()] == ["No", "No", "No", "Yes"]


def test_card_utilisation_rounding(spark):
    rows = [(100000, 79994), (100000, 79996), (100000, 100000), (100000, 100001), (0, 10), (None, 5)]
    df = spark.createDataFrame(rows, "Credit_Limit int, Outstanding_Balance int")
    out = enrich.enrich_cards(df).collect()
    assert [r.Credit_Utilization_Pct for r in out] == [79.99, 80.0, 100.0, 100.0, None, None]
    assert [r.High_Utilization_Flag for r in out] == [0, 1, 1, 1, 0, 0]
    assert [r.Over_Limit_Flag for r in out] == [0, 0, 0, 1, 1, 0]


def test_loan_bands(spark):
    rows = [(100, 50, 19999.99, 649, "Low", AS_OF), (100, 51, 20000.0, 650, None, AS_OF - dt.timedelta(days=1)),
            (10000, 8000, 50000.0, 749, "High", None), (10000, 8001, None, 750, None, AS_OF),
            (0, 0, 1.0, None, "Medium", AS_OF), (1000000, 0, 1.0, 700, "Low", AS_OF),
            (999999, None, 1.0, 700, "Low", AS_OF)]
    df = spark.createDataFrame(rows, "Loan_Amount int, Outstanding_Amount int, EMI_Amount double, "
                                     "Credit_Score_At_Approval int, Risk_Category string, Next_Due_Date date")
    df = df.withColumns({"Disbursement_Date": F.lit(dt.date(2025, 7, 2)), "Collateral_Flag": F.lit("Yes")})
    out = enrich.enrich_loans(df, AS_OF).collect()
    assert [r.Outstanding_Percentage for r in out] == [50.0, 51.0, 80.0, 80.01, None, 0.0, None]
    assert [r.Loan_Risk_Level for r in out] == ["Low", "Medium", "High", "High", "Low", "Low", "Low"]
    assert [r.EMI_Category for r in out] == ["Low EMI", "Medium EMI", "High EMI", "Low EMI", "Low EMI", "Low EMI",
                                             "Low EMI"]
    assert [r.Credit_Score_Category for r in out] == ["Poor", "Good", "Good", "Excellent", "Poor", "Good", "Good"]
    assert [r.Overdue_Flag for r in out] == ["No", "Yes", "No", "No", "No", "No", "No"]
    assert [r.High_Value_Loan_Flag for r in out] == ["No", "No", "No", "No", "No", "Yes", "No"]
    assert out[0].Loan_Age_Months == 12.0 and out[0].Collateral_Status == "Secured Loan"


def test_kyc_expiry_and_risk(spark):
    days = [-1, 0, 30, 31, None]
    rows = [(None if d is None else AS_OF + dt.timedelta(days=d), "Verified", "Y", "Y", "12") for d in days]
    rows += [(AS_OF + dt.timedelta(days=90), "Verified", "YES", "Y", "123456789"), (None, None, None, None, None)]
    df = spark.createDataFrame(rows, "Expiry_Date date, Verification_Status string, Address_Match string, "
                                     "Name_Match string, Document_Number string")
    df = df.withColumn("Issue_Date", F.lit(dt.date(2026, 8, 15)))
    out = enrich.enrich_kyc(df, AS_OF).collect()
    assert [r.KYC_Validity_Status for r in out] == ["Invalid", "Expiring Soon", "Expiring Soon", "Valid", "Valid",
                                                    "Valid", "Valid"]
    assert [r.KYC_Risk_Category for r in out] == ["Medium Risk", "Medium Risk", "Medium Risk", "Low Risk",
                                                  "Low Risk", "High Risk", "Low Risk"]
    assert [r.Verified_Customer_Flag for r in out][:6] == ["Yes", "Yes", "Yes", "Yes", "Yes", "No"]
    assert out[0].Masked_Document_Number == "XXXXXX12" and out[5].Masked_Document_Number == "XXXXXX6789"
    assert out[6].Masked_Document_Number is None
    assert out[0].Document_Age_Months == -1 and out[0].Days_To_Expiry == -1


def test_session_and_fraud_bands(spark):
    s = spark.createDataFrame([
        ("Failed", None, "Tablet", "Opera", "2025-01-01 10:00:00", "2025-01-01 09:30:00"),
        ("Success", "None", "Web", "Chrome", "2025-01-01 23:10:00", None),
        (None, None, "Desktop", None, None, None),
    ], "Status string, Failure_Reason string, Device_Type string, Browser string, li string, lo string")
    s = s.select("*", F.to_timestamp("li").alias("Login_Time"), F.to_timestamp("lo").alias("Logout_Time"))
    out = enrich.enrich_sessions(s).collect()
    assert [r.Session_Duration_Minutes for r in out] == [-30.0, None, None]
    assert [r.Suspicious_Login_Flag for r in out] == ["Yes", "Yes", "No"]
    assert [r.Device_Category for r in out] == ["Mobile Device", "Other", "Desktop"]
    assert [r.Browser_Category for r in out] == ["Unknown Browser", "Supported Browser", "Unknown Browser"]
    assert [r.Failure_Category for r in out] == ["No Failure", "Authentication Failure", "No Failure"]
    assert [r.Login_Hour for r in out] == [10, 23, None]
    f = spark.createDataFrame([(39, 9999), (40, 10000), (69, 49999), (70, 50000), (79, 99999), (80, 100000),
                               (89, None), (90, 1), (None, 5)], "Fraud_Score bigint, Amount bigint")
    out = enrich.enrich_fraud(f).collect()
    assert [r.Fraud_Score_Band for r in out] == ["Low", "Medium", "Medium", "High", "High", "High", "High",
                                                 "Critical", "Low"]
    assert [r.Fraud_Risk_Category for r in out] == ["Low Risk", "Low Risk", "Medium Risk", "Medium Risk",
                                                    "Medium Risk", "High Risk", "High Risk", "High Risk", "Low Risk"]
    assert [r.Amount_Category for r in out] == ["Low", "Medium", "Medium", "High", "High", "Very High", "Low",
                                                "Low", "Low"]


@pytest.mark.parametrize("keys", [["C1", "C1", None, None], ["C1", "C2", "C2", "C3"]])
def test_daily_summary_null_groups(spark, keys):
    rows = [(f"T{i}", k, "ATM Withdrawal" if i % 2 else "POS Purchase", None if i == 3 else 100 * (i + 1))
            for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "Transaction_Id string, Customer_Id string, Transaction_Type string, Amount int")
    df = df.withColumns({"Transaction_Date": F.lit(AS_OF), "City": F.lit(None).cast("string"),
                         "State": F.lit("S"), "Device_Type": F.lit("ATM"), "Response_Code": F.lit("00"),
                         "Available_Balance": F.lit(5), "Transaction_Time": F.lit("7:5")})
    out = summaries.daily_transactions(enrich.enrich_transactions(df)).collect()
    assert sum(r.Daily_Transaction_Count for r in out) == 4
    assert sum(r.Low_Balance_Alerts for r in out) == 4
    assert all(r.Failed_Transactions == 0 for r in out)


def test_corrected_vocabularies(spark):
    from vaultline.functions.rules import Rules
    fixed = Rules.corrected()
    t = spark.createDataFrame([("Success",), ("00",), ("Failed",), (None,)], "Response_Code string").withColumns(
        {"Amount": F.lit(1), "Available_Balance": F.lit(5000), "Transaction_Time": F.lit("1:1"),
         "Transaction_Date": F.lit(AS_OF)})
    assert [r.Failed_Transaction_Flag for r in enrich.enrich_transactions(t).collect()] == [1, 0, 1, 0]
    assert [r.Failed_Transaction_Flag for r in enrich.enrich_transactions(t, fixed).collect()] == [0, 0, 1, 0]
    k = spark.createDataFrame([("Verified", "Yes", "Y"), ("Verified", "No", "Y")],
                              "Verification_Status string, Address_Match string, Name_Match string").withColumns(
        {"Expiry_Date": F.lit(dt.date(2030, 1, 1)), "Issue_Date": F.lit(dt.date(2020, 1, 1)),
         "Document_Number": F.lit("1234")})
    assert [r.KYC_Risk_Category for r in enrich.enrich_kyc(k, AS_OF).collect()] == ["High Risk", "High Risk"]
    assert [r.KYC_Risk_Category for r in enrich.enrich_kyc(k, AS_OF, fixed).collect()] == ["Low Risk", "High Risk"]
    s = spark.createDataFrame([("Success", "None", "Web"), ("Success", None, "Web")],
                              "Status string, Failure_Reason string, Device_Type string").withColumns(
        {"Browser": F.lit("Chrome"), "Login_Time": F.lit(None).cast("timestamp"),
         "Logout_Time": F.lit(None).cast("timestamp")})
    plain = enrich.enrich_sessions(s).collect()
    assert [(r.Suspicious_Login_Flag, r.Device_Category) for r in plain] == [("Yes", "Other"), ("No", "Other")]
    fixed_rows = enrich.enrich_sessions(s, fixed).collect()
    assert [(r.Suspicious_Login_Flag, r.Failure_Category, r.Device_Category) for r in fixed_rows] == [
        ("No", "No Failure", "Desktop"), ("No", "No Failure", "Desktop")]
    assert fixed_rows[0].Failure_Reason == "None"


def test_silver_without_repeatable_choice_keeps_whole_rows(spark):
    from vaultline.operators.silver import silver_table
    from vaultline.sources.schemas import RAW_SCHEMAS
    # made-up customer rows for the test: one key with two differing rows
    base = {f.name: None for f in RAW_SCHEMAS["customers"].fields}
    rows = [dict(base, customer_id="C1", city="Pune", state="MH"), dict(base, customer_id="C1", city="Delhi", state="DL"),
            dict(base, customer_id="C2", city="Noida", state="UP")]
    raw = spark.createDataFrame([tuple(r.values()) for r in rows], RAW_SCHEMAS["customers"])
    out = {(r.Customer_Id, r.City, r.State) for r in silver_table(raw, "customers", repeatable=False).collect()}
    assert len(out) == 2 and ("C2", "Noida", "UP") in out
    assert out & {("C1", "Pune", "MH"), ("C1", "Delhi", "DL")}
    fixed = {(r.Customer_Id, r.City) for r in silver_table(raw, "customers").collect()}
    assert fixed == {("C1", "Delhi"), ("C2", "Noida")}


def test_percentages_round_exact_halves_up(spark):
    from vaultline.functions.columns import pct

    rows = spark.createDataFrame([(30270, 120000), (5517, 20000), (15999, 20000), (-30270, 120000), (1, 0), (None, 5)], "part int, whole int")
    assert [r[0] for r in rows.select(pct("part", "whole")).collect()] == [25.23, 27.59, 80.0, -25.23, None, None]
