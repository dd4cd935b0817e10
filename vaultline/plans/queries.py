"""Runnable queries over a folder of raw banking tables.

Each function takes a ``SparkSession`` and the folder holding the raw tables
(one Parquet dataset per table) and returns a lazy ``DataFrame``; nothing is
collected.  The plan always starts from the raw scan, so Catalyst prunes the
columns each query needs and pushes its filters into the scan.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.columns import strict_utc_timestamp
from vaultline.functions.rules import DEFAULT_SNAPSHOT_DATE, Rules
from vaultline.operators import (
    active_periods, analytics, enrich, forecast, graph, history, identity, marts, quality, repayments, risk_spread, sketches, summaries,
)
from vaultline.operators.cleaning import dedup_by_key
from vaultline.operators.silver import LOGIN_COLUMNS, silver_table
from vaultline.session import cut_lineage, fresh_folder, lake_root
from vaultline.sources import market
from vaultline.sources.raw import read_raw
from vaultline.sources.schemas import BANKING_TABLES, LANDING_TABLES, RAW_SCHEMAS

AS_OF = DEFAULT_SNAPSHOT_DATE


def silver(spark: SparkSession, source_dir: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A silver table, or only its key and the named raw ``columns``."""
    return silver_table(read_raw(spark, source_dir, table), table, columns=columns)


def gold(spark: SparkSession, source_dir: str, table: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Enriched silver table (before any summary)."""
    fn = enrich.ENRICHERS[table]
    s = silver(spark, source_dir, table)
    if table in ("customers", "accounts", "loans", "kyc"):
        return fn(s, as_of)
    return fn(s)


# --- silver -----------------------------------------------------------------

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver(spark, source_dir, "customers")


def silver_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver(spark, source_dir, "accounts")


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver(spark, source_dir, "atm_pos")


def silver_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver(spark, source_dir, "credit_card")


def silver_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver(spark, source_dir, "loans")


def silver_kyc(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver(spark, source_dir, "kyc")


def silver_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver(spark, source_dir, "digital_logs")


def silver_fraud(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver(spark, source_dir, "fraud_events")


# --- gold enrichments -------------------------------------------------------

def gold_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold(spark, source_dir, "customers")


def gold_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold(spark, source_dir, "accounts")


def enrich_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold(spark, source_dir, "atm_pos")


def enrich_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold(spark, source_dir, "credit_card")


def gold_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold(spark, source_dir, "loans")


def gold_kyc(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold(spark, source_dir, "kyc")


def gold_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold(spark, source_dir, "digital_logs")


def gold_fraud(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold(spark, source_dir, "fraud_events")


# --- summaries --------------------------------------------------------------

def daily_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.daily_transactions(enrich_transactions(spark, source_dir))


def card_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.card_portfolio(enrich.enrich_cards(silver(spark, source_dir, "credit_card", summaries.CARD_COLUMNS)))


def loans_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.loans_by_type(gold_loans(spark, source_dir))


def loans_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.loans_by_customer(gold_loans(spark, source_dir))


def kyc_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.kyc_by_status(silver(spark, source_dir, "kyc", summaries.KYC_STATUS_COLUMNS))


def kyc_by_document(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.kyc_by_document(silver(spark, source_dir, "kyc", summaries.KYC_DOCUMENT_COLUMNS))


def kyc_by_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = silver(spark, source_dir, "kyc", summaries.KYC_RISK_COLUMNS)
    return summaries.kyc_by_risk(rows.withColumn("KYC_Risk_Category", enrich.kyc_risk(AS_OF)))


def logins_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.logins_by_customer(enrich.add_login_measures(silver(spark, source_dir, "digital_logs", summaries.LOGIN_CUSTOMER_COLUMNS)))


def logins_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.logins_by_device(silver(spark, source_dir, "digital_logs", summaries.LOGIN_DEVICE_COLUMNS))


def logins_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.logins_by_city(silver(spark, source_dir, "digital_logs", summaries.LOGIN_CITY_COLUMNS))


def peak_login_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = silver(spark, source_dir, "digital_logs", summaries.LOGIN_HOUR_COLUMNS)
    return summaries.peak_login_hours(rows.withColumn("Login_Hour", enrich.utc_hour("Login_Time")))


def fraud_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.fraud_by_customer(gold_fraud(spark, source_dir))


def fraud_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.fraud_by_device(gold_fraud(spark, source_dir))


def fraud_by_ip(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.fraud_by_ip(gold_fraud(spark, source_dir))


def fraud_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return summaries.fraud_by_day(gold_fraud(spark, source_dir))


# --- marts ------------------------------------------------------------------

def account_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.account_analytics(gold_accounts(spark, source_dir), gold_customers(spark, source_dir))


def transaction_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.transaction_analytics(
        gold_customers(spark, source_dir), daily_transactions(spark, source_dir), card_portfolio(spark, source_dir)
    )


def loan_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.loan_analytics(gold_loans(spark, source_dir), gold_customers(spark, source_dir))


def kyc_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.kyc_analytics(gold_kyc(spark, source_dir), gold_customers(spark, source_dir))


def fraud_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.fraud_analytics(
        gold_fraud(spark, source_dir), gold_sessions(spark, source_dir), daily_transactions(spark, source_dir)
    )


# --- analytics ------------------------------------------------------------------

def customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ids of the customer table, one row each (the key column of
    gold_customers, without cleaning every other column to get it)."""
    return read_raw(spark, source_dir, "customers").select(F.col("customer_id").alias("Customer_Id")).distinct()


def customer_360_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_360_summary(
        customer_ids(spark, source_dir), gold_accounts(spark, source_dir), enrich_cards(spark, source_dir),
        gold_loans(spark, source_dir), gold_kyc(spark, source_dir), gold_sessions(spark, source_dir),
        gold_fraud(spark, source_dir),
    )


def fraud_transaction_match(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.fraud_transaction_match(silver_fraud(spark, source_dir), silver_transactions(spark, source_dir))


def kyc_expiring_soon(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.kyc_expiring_soon(gold_kyc(spark, source_dir), gold_customers(spark, source_dir))


def overdue_loans_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.overdue_loans_by_city(gold_loans(spark, source_dir), silver(spark, source_dir, "customers", ("city",)))


def monthly_transaction_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_transaction_pivot(enrich_transactions(spark, source_dir))


def loan_portfolio_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.loan_portfolio_rollup(gold_loans(spark, source_dir))


def top_fraud_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_fraud_customers(fraud_by_customer(spark, source_dir))


def transaction_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.transaction_velocity(silver_transactions(spark, source_dir))


def login_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer, time and status of each login."""
    return silver(spark, source_dir, "digital_logs", LOGIN_COLUMNS)


def login_failure_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.login_failure_streaks(login_times(spark, source_dir))


def fraud_prior_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest login at or before each distinct fraud event (exact event time)."""
    raw = dedup_by_key(read_raw(spark, source_dir, "fraud_events"), "event_id", rows_are_copies=True)
    events = raw.select(
        F.col("event_id").alias("Event_Id"), F.col("customer_id").alias("Customer_Id"),
        strict_utc_timestamp("timestamp").alias("Event_Time"),
    )
    return analytics.prior_session(events, login_times(spark, source_dir))


# --- data quality -----------------------------------------------------------------

def _raw_tables(spark: SparkSession, source_dir: str, tables=BANKING_TABLES) -> dict[str, DataFrame]:
    return {t: read_raw(spark, source_dir, t) for t in tables}


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.data_quality_report(_raw_tables(spark, source_dir))


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_key_report(_raw_tables(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_references(_raw_tables(spark, source_dir))


def validate_landing_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.validate_landing_files(_raw_tables(spark, source_dir, LANDING_TABLES))


# --- market quotes ----------------------------------------------------------------

def flatten_market_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.flatten_market_quotes(read_raw(spark, source_dir, "market_quotes"))


def latest_market_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    return market.latest_market_quotes(flatten_market_quotes(spark, source_dir))


# --- sketches and graphs ----------------------------------------------------------

def approx_distinct_devices_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_devices_per_customer(read_raw(spark, source_dir, "fraud_events"))


def approx_daily_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_daily_active_customers(login_times(spark, source_dir))


def approx_fraud_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_fraud_score_quantiles(silver_fraud(spark, source_dir))


def fraud_rings(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.fraud_rings(read_raw(spark, source_dir, "fraud_events"))


# --- models -----------------------------------------------------------------------


# --- risk and dormancy --------------------------------------------------------------

def customer_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk signals of every product per customer, with a High/Medium/Low tier."""
    return analytics.customer_risk_profile(
        customer_ids(spark, source_dir), enrich.enrich_kyc(silver_kyc(spark, source_dir), AS_OF, Rules.corrected()),
        gold_fraud(spark, source_dir), gold_loans(spark, source_dir), enrich_cards(spark, source_dir), gold_sessions(spark, source_dir),
    )


def dormant_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active accounts without a transaction or login in the 90 days up to the snapshot date."""
    return analytics.dormant_accounts(
        silver(spark, source_dir, "accounts", analytics.ACCOUNT_COLUMNS), silver_transactions(spark, source_dir),
        login_times(spark, source_dir), AS_OF,
    )


def merchant_spend_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly point-of-sale spend per merchant category."""
    return analytics.merchant_spend_by_category(
        enrich.enrich_transactions(silver_transactions(spark, source_dir), Rules.corrected()))


def transaction_amount_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Own and partner-network transactions far above the customer's usual amounts."""
    partner = spark.read.schema(RAW_SCHEMAS["atm_pos"]).parquet(os.path.join(source_dir, "partner_atm_pos.parquet"))
    tables = {"atm_pos": silver_transactions(spark, source_dir), "partner_atm_pos": silver_table(partner, "atm_pos")}
    own, other = (df.withColumn("Source_Table", F.lit(name)) for name, df in tables.items())
    return analytics.transaction_amount_anomalies(own.unionByName(other))


def shared_device_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Devices of the fraud events, with their customers and the ring they link."""
    return graph.shared_device_report(read_raw(spark, source_dir, "fraud_events"))


# --- identities, schedules and forecasts ----------------------------------------------

def resolve_customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """One person id for all customer ids registered for the same person."""
    return identity.resolve_customer_identities(read_raw(spark, source_dir, "customers"), read_raw(spark, source_dir, "kyc"))


def loan_repayment_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Instalments that running loans bring in each month."""
    return repayments.loan_repayment_calendar(silver(spark, source_dir, "loans", repayments.SCHEDULE_COLUMNS))


def atm_cash_forecast(spark: SparkSession, source_dir: str, month: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Each city's ATM withdrawals for every day of a month, forecast from the days before it."""
    return forecast.atm_cash_forecast(daily_transactions(spark, source_dir), month)


# --- customers over time and among others ----------------------------------------------

# Tables of the partner network, laid out like the bank's own.
PARTNER_TABLES = {"partner_atm_pos": "atm_pos", "partner_fraud_events": "fraud_events"}


def own_and_partner(spark: SparkSession, source_dir: str, tables: Iterable[str]) -> dict[str, DataFrame]:
    """Raw tables by name, those of the partner network included."""
    return {t: spark.read.schema(RAW_SCHEMAS[PARTNER_TABLES.get(t, t)]).parquet(os.path.join(source_dir, f"{t}.parquet")) for t in tables}


def customer_state_at_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transaction with the customer's document, accounts and loans as of its day."""
    raw = own_and_partner(spark, source_dir, ("atm_pos", "partner_atm_pos", "kyc", "accounts", "loans"))
    return history.customer_state_at_transaction({t: raw[t] for t in ("atm_pos", "partner_atm_pos")}, raw["kyc"], raw["accounts"], raw["loans"])


def customer_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everything dated about each customer in one numbered list."""
    return history.customer_timeline(own_and_partner(spark, source_dir, history.DATED))


def card_in_two_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card transactions of one customer in two cities within an hour."""
    raw = own_and_partner(spark, source_dir, ("atm_pos", "partner_atm_pos"))
    return history.card_in_two_cities({t: silver_table(rows, "atm_pos", columns=history.CARD_USE_COLUMNS) for t, rows in raw.items()})


def spread_fraud_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud score of each customer, spread over shared devices and IP addresses."""
    columns = ["event_id", "customer_id", "fraud_score", "device_id", "ip"]
    own, partner = (rows.select(columns).dropDuplicates(["event_id"]) for rows in own_and_partner(spark, source_dir, ("fraud_events", "partner_fraud_events")).values())
    return risk_spread.spread_fraud_risk(own.unionByName(partner))


def active_customers_any_period(spark: SparkSession, source_dir: str, periods: DataFrame | None = None) -> DataFrame:
    """Distinct active customers in any periods, from daily summaries built table by table."""
    summaries_dir = fresh_folder(os.path.join(lake_root(spark), "summaries"), "active-customers")
    raw = own_and_partner(spark, source_dir, ("digital_logs", "atm_pos", "partner_atm_pos"))
    for table, rows in raw.items():
        day = F.to_date(F.substring("login_time", 1, 10)) if table == "digital_logs" else F.col("transaction_date")
        if table == "digital_logs":
            rows = rows.where(strict_utc_timestamp("login_time").isNotNull())
        active_periods.add_active_days(rows.select("customer_id", day.alias("day")), summaries_dir)
    return active_periods.active_customers(spark, summaries_dir, periods)
