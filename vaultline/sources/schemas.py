"""Declared schemas of the raw banking sources and of the silver tables.

Raw tables are read with these schemas rather than inferred ones: inference
drops leading zeros from identifiers, turns decimals into doubles and costs an
extra pass.  Database extracts arrive typed; the landing files (kyc,
digital_logs) and the fraud feed keep dates and times as text until silver.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "date": T.DateType(), "decimal(18,2)": T.DecimalType(18, 2),
}


def _schema(spec: str) -> T.StructType:
    """'name type, name type, ...' with flat column types only."""
    fields = []
    for item in spec.split(", "):
        name, typ = item.split(" ")
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        "customer_id string, full_name string, gender string, dob date, age int, "
        "phone string, email string, address string, city string, state string, "
        "pincode string, kyc_status string, kyc_date date"
    ),
    "accounts": _schema(
        "account_no string, customer_id string, account_type string, "
        "account_open_date date, account_status string, nominee_name string, "
        "nominee_relation string, occupation string, annual_income decimal(18,2), "
        "credit_score int"
    ),
    "atm_pos": _schema(
        "transaction_id string, customer_id string, transaction_type string, "
        "amount int, transaction_date date, transaction_time string, "
        "merchant_name string, merchant_category string, atm_id string, "
        "terminal_id string, city string, state string, response_code string, "
        "available_balance int, device_type string"
    ),
    "credit_card": _schema(
        "card_number string, customer_id string, card_type string, credit_limit int, "
        "available_limit int, outstanding_balance int, minimum_due int, "
        "billing_start date, billing_end date, due_date date, interest_rate double, "
        "card_status string, reward_points int"
    ),
    "loans": _schema(
        "loan_id string, customer_id string, loan_type string, loan_amount int, "
        "interest_rate double, loan_tenure_months int, emi_amount double, "
        "disbursement_date date, loan_status string, outstanding_amount int, "
        "next_due_date date, payment_frequency string, collateral_flag string, "
        "credit_score_at_approval int, risk_category string"
    ),
    "kyc": _schema(
        "kyc_id string, customer_id string, document_type string, "
        "document_number string, issue_date string, expiry_date string, "
        "verification_status string, verification_method string, "
        "uploaded_date string, address_match string, name_match string"
    ),
    "digital_logs": _schema(
        "log_id string, customer_id string, session_id string, login_time string, "
        "logout_time string, ip_address string, device_type string, os string, "
        "browser string, action_type string, status string, city string, "
        "failure_reason string"
    ),
    "fraud_events": _schema(
        "event_id string, customer_id string, transaction_id string, amount bigint, "
        "device_id string, ip string, fraud_score bigint, timestamp string, "
        "event_type string"
    ),
    "market_quotes": T.StructType([
        T.StructField("request_id", T.StringType(), True),
        T.StructField("quote_time", T.StringType(), True),
        T.StructField("stocks", T.ArrayType(T.StructType([
            T.StructField("symbol", T.StringType(), True),
            T.StructField("price", T.LongType(), True),
        ])), True),
        T.StructField("interest_rates", T.ArrayType(T.StructType([
            T.StructField("country", T.StringType(), True),
            T.StructField("rate", T.DoubleType(), True),
        ])), True),
    ]),
}

# The eight banking tables that go through bronze, silver and gold.
BANKING_TABLES = (
    "customers", "accounts", "atm_pos", "credit_card",
    "loans", "kyc", "digital_logs", "fraud_events",
)

# Tables extracted from the source databases, and those that arrive as files.
DATABASE_TABLES = ("customers", "accounts", "atm_pos", "credit_card", "loans")
LANDING_TABLES = ("kyc", "digital_logs", "fraud_events")

# Primary key of each raw table (its first column).
RAW_KEYS = {
    "customers": "customer_id",
    "accounts": "account_no",
    "atm_pos": "transaction_id",
    "credit_card": "card_number",
    "loans": "loan_id",
    "kyc": "kyc_id",
    "digital_logs": "log_id",
    "fraud_events": "event_id",
}

# Tables whose rows sharing a key are exact copies (replays and re-sent rows),
# so any row of a key is the whole row and deduplication may keep any.
KEY_ROWS_ARE_COPIES = frozenset({"atm_pos", "loans", "fraud_events"})

# Raw column -> silver column, in raw column order.
RENAMES: dict[str, dict[str, str]] = {
    "customers": {
        "customer_id": "Customer_Id", "full_name": "Customer_Name",
        "gender": "Customer_Gender", "dob": "Customer_DOB", "age": "Customer_Age",
        "phone": "Customer_Phone", "email": "Customer_Email",
        "address": "Customer_Address", "city": "City", "state": "State",
        "pincode": "Pincode", "kyc_status": "KYC_Status", "kyc_date": "KYC_Date",
    },
    "accounts": {
        "account_no": "Account_Number", "customer_id": "Customer_Id",
        "account_type": "Account_Type", "account_open_date": "Account_Open_Date",
        "account_status": "Account_Status", "nominee_name": "Nominee_Name",
        "nominee_relation": "Nominee_Relation", "occupation": "Occupation",
        "annual_income": "Annual_Income", "credit_score": "Credit_Score",
    },
    "atm_pos": {
        "transaction_id": "Transaction_Id", "customer_id": "Customer_Id",
        "transaction_type": "Transaction_Type", "amount": "Amount",
        "transaction_date": "Transaction_Date", "transaction_time": "Transaction_Time",
        "merchant_name": "Merchant_Name", "merchant_category": "Merchant_Category",
        "atm_id": "ATM_Id", "terminal_id": "Terminal_Id", "city": "City",
        "state": "State", "response_code": "Response_Code",
        "available_balance": "Available_Balance", "device_type": "Device_Type",
    },
    "credit_card": {
        "card_number": "Card_Number", "customer_id": "Customer_Id",
        "card_type": "Card_Type", "credit_limit": "Credit_Limit",
        "available_limit": "Available_Limit",
        "outstanding_balance": "Outstanding_Balance", "minimum_due": "Minimum_Due",
        "billing_start": "Billing_Start", "billing_end": "Billing_End",
        "due_date": "Due_Date", "interest_rate": "Interest_Rate",
        "card_status": "Card_Status", "reward_points": "Reward_Points",
    },
    "loans": {
        "loan_id": "Loan_Id", "customer_id": "Customer_Id", "loan_type": "Loan_Type",
        "loan_amount": "Loan_Amount", "interest_rate": "Loan_Interest_Rate",
        "loan_tenure_months": "Loan_Tenure_Months", "emi_amount": "EMI_Amount",
        "disbursement_date": "Disbursement_Date", "loan_status": "Loan_Status",
        "outstanding_amount": "Outstanding_Amount", "next_due_date": "Next_Due_Date",
        "payment_frequency": "Payment_Frequency", "collateral_flag": "Collateral_Flag",
        "credit_score_at_approval": "Credit_Score_At_Approval",
        "risk_category": "Risk_Category",
    },
    "kyc": {
        "kyc_id": "KYC_Id", "customer_id": "Customer_Id",
        "document_type": "Document_Type", "document_number": "Document_Number",
        "issue_date": "Issue_Date", "expiry_date": "Expiry_Date",
        "verification_status": "Verification_Status",
        "verification_method": "Verification_Method",
        "uploaded_date": "Uploaded_Date", "address_match": "Address_Match",
        "name_match": "Name_Match",
    },
    "digital_logs": {
        "log_id": "Log_Id", "customer_id": "Customer_Id", "session_id": "Session_Id",
        "login_time": "Login_Time", "logout_time": "Logout_Time",
        "ip_address": "Ip_Address", "device_type": "Device_Type", "os": "OS",
        "browser": "Browser", "action_type": "Action_Type", "status": "Status",
        "city": "City", "failure_reason": "Failure_Reason",
    },
    "fraud_events": {
        "event_id": "Event_Id", "customer_id": "Customer_Id",
        "transaction_id": "Transaction_Id", "amount": "Amount",
        "device_id": "Device_Id", "ip": "IP", "fraud_score": "Fraud_Score",
        "timestamp": "Date", "event_type": "Event_Type",
    },
}

# Names of the silver, gold and catalog tables for each raw table.
SILVER_NAMES = {
    "customers": "customers", "accounts": "account", "atm_pos": "atm_pos",
    "credit_card": "credit_card", "loans": "loan", "kyc": "kyc",
    "digital_logs": "digital_logs", "fraud_events": "fraud",
}
GOLD_NAMES = {
    "customers": "customer", "accounts": "account", "atm_pos": "atm_pos",
    "credit_card": "credit_card", "loans": "loan", "kyc": "kyc",
    "digital_logs": "digital_logs", "fraud_events": "fraud",
}
