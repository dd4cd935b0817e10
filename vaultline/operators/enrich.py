"""Gold enrichments: derived attributes appended to each silver table.

Every function keeps all rows and columns of its input and appends the
derived columns in a fixed order, in one projection.  In each banding rule the
first matching branch wins and a comparison with null never matches, so null
inputs fall through to the ``otherwise`` branch (or stay null where a rule has
none).  ``as_of`` replaces the wall clock so results are repeatable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions import duck_sql as q
from vaultline.functions.columns import hour_of_time_text, mask_tail, pct, years_since
from vaultline.functions.rules import DEFAULT_RULES, DEFAULT_SNAPSHOT_DATE, Rules
from vaultline.functions.time import utc_hour
from vaultline.operators.silver import SILVER_SQL, silver_sql

AS_OF = DEFAULT_SNAPSHOT_DATE


def enrich_customers(df: DataFrame, as_of: dt.date = AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tenure in years since KYC, KYC activity flag, location, masked phone."""
    return df.withColumns({
        "Customer_Tenure": years_since("KYC_Date", as_of),
        "Active_KYC_Flag": F.when(F.col("KYC_Status") == rules.verified_value, "Active").otherwise("Inactive"),
        "Customer_Location": F.concat_ws(", ", "City", "State"),
        # characters 7-10 of the phone; the raw phone stays in Customer_Phone
        "Phone_Number": mask_tail("Customer_Phone", "******", 7, 4),
    })


def enrich_accounts(df: DataFrame, as_of: dt.date = AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Account age, income band, customer segment, nominee flag, score band."""
    inc, score = F.col("Annual_Income"), F.col("Credit_Score")
    r = rules
    return df.withColumns({
        "Account_Age": years_since("Account_Open_Date", as_of),
        "Income_Category": F.when(inc <= r.low_income_max, "Low Income")
        .when(inc <= r.medium_income_max, "Medium Income")
        .when(inc > r.medium_income_max, "High Income"),
        "Customer_Segment": F.when((inc >= r.premium_income_min) & (score >= r.premium_score_min), "Premium")
        .when((inc >= r.gold_income_min) & (inc < r.premium_income_min) & (score >= r.gold_score_min), "Gold")
        .otherwise("Regular"),
        "Has_Nominee_Flag": F.when(
            F.col("Nominee_Name").isNull() | (F.trim(F.col("Nominee_Name")) == ""), "No"
        ).otherwise("Yes"),
        "Credit_Score_Category": F.when(score > 790, "Excellent")
        .when((score >= 771) & (score <= 790), "Good")
        .when((score >= 731) & (score <= 770), "Fair")
        .when((score >= 681) & (score <= 730), "Average")
        .when(score < 681, "Poor"),
    })


def enrich_transactions(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """High-value, failure and low-balance flags; hour, year and month."""
    return df.withColumns({
        "High_Value_Flag": F.when(F.col("Amount") > rules.high_value_amount, 1).otherwise(0),
        "Failed_Transaction_Flag": F.when(~F.col("Response_Code").isin(list(rules.success_codes)), 1).otherwise(0),
        "Low_Balance_Alert": F.when(F.col("Available_Balance") < rules.low_balance, 1).otherwise(0),
        "Transaction_Hour": hour_of_time_text("Transaction_Time"),
        "Year": F.year("Transaction_Date"),
        "Month": F.month("Transaction_Date"),
    })


def enrich_cards(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Credit utilisation percentage, high-utilisation and over-limit flags."""
    util = pct("Outstanding_Balance", "Credit_Limit")
    return df.withColumn("Credit_Utilization_Pct", util).withColumns({
        "High_Utilization_Flag": F.when(F.col("Credit_Utilization_Pct") >= rules.high_utilization_pct, 1).otherwise(0),
        "Over_Limit_Flag": F.when(F.col("Outstanding_Balance") > F.col("Credit_Limit"), 1).otherwise(0),
    })


def enrich_loans(df: DataFrame, as_of: dt.date = AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Loan age, repayment progress, overdue, collateral, score, risk, EMI bands."""
    r = rules
    out = df.withColumns({
        "Loan_Age_Months": F.round(F.months_between(F.lit(as_of), F.col("Disbursement_Date")), 0),
        "Outstanding_Percentage": pct("Outstanding_Amount", "Loan_Amount"),
        "Paid_amount": F.col("Loan_Amount") - F.col("Outstanding_Amount"),
    })
    score, op = F.col("Credit_Score_At_Approval"), F.col("Outstanding_Percentage")
    return out.withColumns({
        "Loan_Completion_Percentage": pct("Paid_amount", "Loan_Amount"),
        "High_Value_Loan_Flag": F.when(F.col("Loan_Amount") >= r.high_value_loan, "Yes").otherwise("No"),
        "Overdue_Flag": F.when(F.col("Next_Due_Date") < F.lit(as_of), "Yes").otherwise("No"),
        "Collateral_Status": F.when(F.col("Collateral_Flag") == "Yes", "Secured Loan").otherwise("Unsecured Loan"),
        "Credit_Score_Category": F.when(score >= 750, "Excellent").when(score >= 650, "Good").otherwise("Poor"),
        "Loan_Risk_Level": F.when((F.col("Risk_Category") == "High") | (op > 80), "High")
        .when(op > 50, "Medium").otherwise("Low"),
        "EMI_Category": F.when(F.col("EMI_Amount") >= r.high_emi, "High EMI")
        .when(F.col("EMI_Amount") >= r.medium_emi, "Medium EMI").otherwise("Low EMI"),
    })


def kyc_risk(as_of: dt.date = AS_OF, rules: Rules = DEFAULT_RULES) -> Column:
    """Risk category of a KYC row, from its verification, matches and expiry."""
    address, name = (F.col(c).isin(list(rules.match_values)) for c in ("Address_Match", "Name_Match"))
    days = F.datediff(F.col("Expiry_Date"), F.lit(as_of))
    return (F.when((F.col("Verification_Status") != rules.verified_value) | ~address | ~name, "High Risk")
            .when(days <= rules.expiring_days, "Medium Risk").otherwise("Low Risk"))


def enrich_kyc(df: DataFrame, as_of: dt.date = AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Document age, expiry and validity, verification flags, KYC risk, masked number."""
    r = rules
    asof = F.lit(as_of)
    vs = F.col("Verification_Status")
    am, nm = F.col("Address_Match").isin(list(r.match_values)), F.col("Name_Match").isin(list(r.match_values))
    days = F.datediff(F.col("Expiry_Date"), asof)
    return df.withColumns({
        "Document_Age_Months": F.months_between(asof, F.col("Issue_Date")).cast("int"),
        "KYC_Expiry_Flag": F.when(F.col("Expiry_Date") < asof, "Expired").otherwise("Active"),
        "Days_To_Expiry": days,
        "KYC_Validity_Status": F.when(F.col("Expiry_Date") < asof, "Invalid")
        .when(days <= r.expiring_days, "Expiring Soon").otherwise("Valid"),
        "Verified_Customer_Flag": F.when((vs == r.verified_value) & am & nm, "Yes").otherwise("No"),
        "Address_Verification_Flag": F.when(am, "Matched").otherwise("Not Matched"),
        "Name_Verification_Flag": F.when(nm, "Matched").otherwise("Not Matched"),
        "KYC_Risk_Category": kyc_risk(as_of, rules),
        "Masked_Document_Number": mask_tail("Document_Number", "XXXXXX", -4, 4),
    })


def add_login_measures(df: DataFrame) -> DataFrame:
    """Session length, login hour and success/failure flags, from the times and the status."""
    status = F.col("Status")
    return df.withColumns({
        "Session_Duration_Minutes": (F.unix_timestamp("Logout_Time") - F.unix_timestamp("Login_Time")) / 60,
        "Login_Hour": utc_hour("Login_Time"),
        "Login_Success_Flag": F.when(status == "Success", 1).otherwise(0),
        "Failed_Login_Flag": F.when(status == "Failed", 1).otherwise(0),
    })


def enrich_sessions(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Session length, login hour, success/failure flags, device, browser and failure classes."""
    status, reason = F.col("Status"), F.col("Failure_Reason")
    if rules.no_failure_texts:
        reason = F.when(~reason.isin(list(rules.no_failure_texts)), reason)
    return add_login_measures(df).withColumns({
        # the text 'None' is a reason like any other, so such logins count as suspicious
        "Suspicious_Login_Flag": F.when((status == "Failed") | reason.isNotNull(), "Yes").otherwise("No"),
        "Device_Category": F.when(F.col("Device_Type").isin(list(rules.mobile_devices)), "Mobile Device")
        .when(F.col("Device_Type").isin(list(rules.desktop_devices)), "Desktop").otherwise("Other"),
        "Browser_Category": F.when(F.col("Browser").isin(list(rules.supported_browsers)), "Supported Browser")
        .otherwise("Unknown Browser"),
        "Failure_Category": F.when(reason.isNull(), "No Failure").otherwise("Authentication Failure"),
    })


def enrich_fraud(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fraud risk category and flag, high-amount flag, amount and score bands."""
    s, a = F.col("Fraud_Score"), F.col("Amount")
    r = rules
    return df.withColumns({
        "Fraud_Risk_Category": F.when(s >= r.high_risk_score, "High Risk")
        .when(s >= r.medium_risk_score, "Medium Risk").otherwise("Low Risk"),
        "High_Risk_Fraud_Flag": F.when(s >= r.high_risk_score, "Yes").otherwise("No"),
        "High_Amount_Transaction_Flag": F.when(a >= 50000, "Yes").otherwise("No"),
        "Amount_Category": F.when(a >= 100000, "Very High").when(a >= 50000, "High")
        .when(a >= 10000, "Medium").otherwise("Low"),
        "Fraud_Score_Band": F.when(s >= 90, "Critical").when(s >= 70, "High")
        .when(s >= 40, "Medium").otherwise("Low"),
    })


ENRICHERS = {
    "customers": enrich_customers,
    "accounts": enrich_accounts,
    "atm_pos": enrich_transactions,
    "credit_card": enrich_cards,
    "loans": enrich_loans,
    "kyc": enrich_kyc,
    "digital_logs": enrich_sessions,
    "fraud_events": enrich_fraud,
}

# ---------------------------------------------------------------------------
# DuckDB statements of the same results over the raw tables.

_D = q.date_lit(AS_OF)

_GOLD_EXTRA = {
    "customers": [
        f"{q.half_up(q.months_between(_D, 'KYC_Date') + ' / 12', 1)} AS Customer_Tenure",
        "CASE WHEN KYC_Status = 'Verified' THEN 'Active' ELSE 'Inactive' END AS Active_KYC_Flag",
        "concat_ws(', ', City, State) AS Customer_Location",
        "'******' || substring(Customer_Phone, 7, 4) AS Phone_Number",
    ],
    "accounts": [
        f"{q.half_up(q.months_between(_D, 'Account_Open_Date') + ' / 12', 1)} AS Account_Age",
        "CASE WHEN Annual_Income <= 500000 THEN 'Low Income' WHEN Annual_Income <= 1200000 THEN 'Medium Income' "
        "WHEN Annual_Income > 1200000 THEN 'High Income' END AS Income_Category",
        "CASE WHEN Annual_Income >= 1000000 AND Credit_Score >= 750 THEN 'Premium' "
        "WHEN Annual_Income >= 500000 AND Annual_Income < 1000000 AND Credit_Score >= 700 THEN 'Gold' "
        "ELSE 'Regular' END AS Customer_Segment",
        "CASE WHEN Nominee_Name IS NULL OR trim(Nominee_Name, ' ') = '' THEN 'No' ELSE 'Yes' END AS Has_Nominee_Flag",
        "CASE WHEN Credit_Score > 790 THEN 'Excellent' WHEN Credit_Score BETWEEN 771 AND 790 THEN 'Good' "
        "WHEN Credit_Score BETWEEN 731 AND 770 THEN 'Fair' WHEN Credit_Score BETWEEN 681 AND 730 THEN 'Average' "
        "WHEN Credit_Score < 681 THEN 'Poor' END AS Credit_Score_Category",
    ],
    "atm_pos": [
        "CASE WHEN Amount > 50000 THEN 1 ELSE 0 END AS High_Value_Flag",
        "CASE WHEN Response_Code <> '00' THEN 1 ELSE 0 END AS Failed_Transaction_Flag",
        "CASE WHEN Available_Balance < 1000 THEN 1 ELSE 0 END AS Low_Balance_Alert",
        "CASE WHEN regexp_full_match(Transaction_Time, '([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2})(\\.[0-9]+)?)?') "
        "AND regexp_extract(Transaction_Time, '^([0-9]{1,2}):([0-9]{1,2})', 1)::int <= 23 "
        "AND regexp_extract(Transaction_Time, '^([0-9]{1,2}):([0-9]{1,2})', 2)::int <= 59 "
        "AND coalesce(nullif(regexp_extract(Transaction_Time, '^[0-9]{1,2}:[0-9]{1,2}:([0-9]{1,2})', 1), '')::int, 0) <= 59 "
        "THEN regexp_extract(Transaction_Time, '^([0-9]{1,2}):', 1)::int END AS Transaction_Hour",
        "year(Transaction_Date)::int AS Year",
        "month(Transaction_Date)::int AS Month",
    ],
    "credit_card": [
        f"{q.percentage('Outstanding_Balance', 'Credit_Limit')} "
        "AS Credit_Utilization_Pct",
    ],
    "loans": [
        f"round({q.months_between(_D, 'Disbursement_Date')}, 0) AS Loan_Age_Months",
        f"{q.percentage('Outstanding_Amount', 'Loan_Amount')} "
        "AS Outstanding_Percentage",
        "(Loan_Amount - Outstanding_Amount)::int AS Paid_amount",
    ],
    "kyc": [
        f"trunc({q.months_between(_D, 'Issue_Date')})::int AS Document_Age_Months",
        f"CASE WHEN Expiry_Date < {_D} THEN 'Expired' ELSE 'Active' END AS KYC_Expiry_Flag",
        f"(Expiry_Date - {_D})::int AS Days_To_Expiry",
        f"CASE WHEN Expiry_Date < {_D} THEN 'Invalid' WHEN Expiry_Date - {_D} <= 30 THEN 'Expiring Soon' "
        "ELSE 'Valid' END AS KYC_Validity_Status",
        "CASE WHEN Verification_Status = 'Verified' AND Address_Match = 'Y' AND Name_Match = 'Y' THEN 'Yes' "
        "ELSE 'No' END AS Verified_Customer_Flag",
        "CASE WHEN Address_Match = 'Y' THEN 'Matched' ELSE 'Not Matched' END AS Address_Verification_Flag",
        "CASE WHEN Name_Match = 'Y' THEN 'Matched' ELSE 'Not Matched' END AS Name_Verification_Flag",
        "CASE WHEN Verification_Status <> 'Verified' OR Address_Match <> 'Y' OR Name_Match <> 'Y' THEN 'High Risk' "
        f"WHEN Expiry_Date - {_D} <= 30 THEN 'Medium Risk' ELSE 'Low Risk' END AS KYC_Risk_Category",
        "'XXXXXX' || right(Document_Number, 4) AS Masked_Document_Number",
    ],
    "digital_logs": [
        "date_diff('second', Login_Time, Logout_Time) / 60.0 AS Session_Duration_Minutes",
        "hour(Login_Time)::int AS Login_Hour",
        "CASE WHEN Status = 'Success' THEN 1 ELSE 0 END AS Login_Success_Flag",
        "CASE WHEN Status = 'Failed' THEN 1 ELSE 0 END AS Failed_Login_Flag",
        "CASE WHEN Status = 'Failed' OR Failure_Reason IS NOT NULL THEN 'Yes' ELSE 'No' END AS Suspicious_Login_Flag",
        "CASE WHEN Device_Type IN ('Mobile', 'Tablet') THEN 'Mobile Device' WHEN Device_Type = 'Desktop' "
        "THEN 'Desktop' ELSE 'Other' END AS Device_Category",
        "CASE WHEN Browser IN ('Chrome', 'Edge', 'Firefox', 'Safari') THEN 'Supported Browser' "
        "ELSE 'Unknown Browser' END AS Browser_Category",
        "CASE WHEN Failure_Reason IS NULL THEN 'No Failure' ELSE 'Authentication Failure' END AS Failure_Category",
    ],
    "fraud_events": [
        "CASE WHEN Fraud_Score >= 80 THEN 'High Risk' WHEN Fraud_Score >= 50 THEN 'Medium Risk' "
        "ELSE 'Low Risk' END AS Fraud_Risk_Category",
        "CASE WHEN Fraud_Score >= 80 THEN 'Yes' ELSE 'No' END AS High_Risk_Fraud_Flag",
        "CASE WHEN Amount >= 50000 THEN 'Yes' ELSE 'No' END AS High_Amount_Transaction_Flag",
        "CASE WHEN Amount >= 100000 THEN 'Very High' WHEN Amount >= 50000 THEN 'High' "
        "WHEN Amount >= 10000 THEN 'Medium' ELSE 'Low' END AS Amount_Category",
        "CASE WHEN Fraud_Score >= 90 THEN 'Critical' WHEN Fraud_Score >= 70 THEN 'High' "
        "WHEN Fraud_Score >= 40 THEN 'Medium' ELSE 'Low' END AS Fraud_Score_Band",
    ],
}

# Columns computed from other derived columns, added in a second step.
_GOLD_SECOND = {
    "credit_card": [
        "CASE WHEN Credit_Utilization_Pct >= 80 THEN 1 ELSE 0 END AS High_Utilization_Flag",
        "CASE WHEN Outstanding_Balance > Credit_Limit THEN 1 ELSE 0 END AS Over_Limit_Flag",
    ],
    "loans": [
        f"{q.percentage('Paid_amount', 'Loan_Amount')} "
        "AS Loan_Completion_Percentage",
        "CASE WHEN Loan_Amount >= 1000000 THEN 'Yes' ELSE 'No' END AS High_Value_Loan_Flag",
        f"CASE WHEN Next_Due_Date < {_D} THEN 'Yes' ELSE 'No' END AS Overdue_Flag",
        "CASE WHEN Collateral_Flag = 'Yes' THEN 'Secured Loan' ELSE 'Unsecured Loan' END AS Collateral_Status",
        "CASE WHEN Credit_Score_At_Approval >= 750 THEN 'Excellent' WHEN Credit_Score_At_Approval >= 650 "
        "THEN 'Good' ELSE 'Poor' END AS Credit_Score_Category",
        "CASE WHEN Risk_Category = 'High' OR Outstanding_Percentage > 80 THEN 'High' "
        "WHEN Outstanding_Percentage > 50 THEN 'Medium' ELSE 'Low' END AS Loan_Risk_Level",
        "CASE WHEN EMI_Amount >= 50000 THEN 'High EMI' WHEN EMI_Amount >= 20000 THEN 'Medium EMI' "
        "ELSE 'Low EMI' END AS EMI_Category",
    ],
}


def enriched_sql(table: str, columns: Sequence[str] | None = None, derived: Sequence[str] | None = None) -> str:
    """A silver table, or only its key and the raw ``columns``, with all derived columns or those named."""
    extra = [e for e in _GOLD_EXTRA[table] if derived is None or e.endswith(tuple(f" AS {name}" for name in derived))]
    s = f"SELECT *, {', '.join(extra)} FROM ({silver_sql(table, columns) if columns else SILVER_SQL[table]})"
    if table in _GOLD_SECOND and derived is None:
        s = f"SELECT *, {', '.join(_GOLD_SECOND[table])} FROM ({s})"
    return s


GOLD_CUSTOMERS_SQL = enriched_sql("customers")
GOLD_ACCOUNTS_SQL = enriched_sql("accounts")
ENRICHED_TRANSACTIONS_SQL = enriched_sql("atm_pos")
ENRICHED_CARDS_SQL = enriched_sql("credit_card")
GOLD_LOANS_SQL = enriched_sql("loans")
GOLD_KYC_SQL = enriched_sql("kyc")
GOLD_SESSIONS_SQL = enriched_sql("digital_logs")
GOLD_FRAUD_SQL = enriched_sql("fraud_events")

ENRICHED_SQL = {
    "customers": GOLD_CUSTOMERS_SQL,
    "accounts": GOLD_ACCOUNTS_SQL,
    "atm_pos": ENRICHED_TRANSACTIONS_SQL,
    "credit_card": ENRICHED_CARDS_SQL,
    "loans": GOLD_LOANS_SQL,
    "kyc": GOLD_KYC_SQL,
    "digital_logs": GOLD_SESSIONS_SQL,
    "fraud_events": GOLD_FRAUD_SQL,
}
