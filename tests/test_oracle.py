"""Every query with a DuckDB statement of its result is compared with it, on
the sf0.01 sample and on the odd sample (nulls, repeated rows, repeated keys)."""

import pytest

from sqlcheck import assert_same
from vaultline.operators import analytics, enrich, history, identity, marts, quality, repayments, silver, summaries
from vaultline.plans import queries as q
from vaultline.sources import market

CASES = {
    "silver_customers": (q.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    "silver_accounts": (q.silver_accounts, silver.SILVER_ACCOUNTS_SQL),
    "silver_transactions": (q.silver_transactions, silver.SILVER_TRANSACTIONS_SQL),
    "silver_cards": (q.silver_cards, silver.SILVER_CARDS_SQL),
    "silver_loans": (q.silver_loans, silver.SILVER_LOANS_SQL),
    "silver_kyc": (q.silver_kyc, silver.SILVER_KYC_SQL),
    "silver_sessions": (q.silver_sessions, silver.SILVER_SESSIONS_SQL),
    "silver_fraud": (q.silver_fraud, silver.SILVER_FRAUD_SQL),
    "gold_customers": (q.gold_customers, enrich.GOLD_CUSTOMERS_SQL),
    "gold_accounts": (q.gold_accounts, enrich.GOLD_ACCOUNTS_SQL),
    "enrich_transactions": (q.enrich_transactions, enrich.ENRICHED_TRANSACTIONS_SQL),
    "enrich_cards": (q.enrich_cards, enrich.ENRICHED_CARDS_SQL),
    "gold_loans": (q.gold_loans, enrich.GOLD_LOANS_SQL),
    "gold_kyc": (q.gold_kyc, enrich.GOLD_KYC_SQL),
    "gold_sessions": (q.gold_sessions, enrich.GOLD_SESSIONS_SQL),
    "gold_fraud": (q.gold_fraud, enrich.GOLD_FRAUD_SQL),
    "daily_transactions": (q.daily_transactions, summaries.DAILY_TRANSACTIONS_SQL),
    "card_portfolio": (q.card_portfolio, summaries.CARD_PORTFOLIO_SQL),
    "loans_by_type": (q.loans_by_type, summaries.LOANS_BY_TYPE_SQL),
    "loans_by_customer": (q.loans_by_customer, summaries.LOANS_BY_CUSTOMER_SQL),
    "kyc_by_status": (q.kyc_by_status, summaries.KYC_BY_STATUS_SQL),
    "kyc_by_document": (q.kyc_by_document, summaries.KYC_BY_DOCUMENT_SQL),
    "kyc_by_risk": (q.kyc_by_risk, summaries.KYC_BY_RISK_SQL),
    "logins_by_customer": (q.logins_by_customer, summaries.LOGINS_BY_CUSTOMER_SQL),
    "logins_by_device": (q.logins_by_device, summaries.LOGINS_BY_DEVICE_SQL),
    "logins_by_city": (q.logins_by_city, summaries.LOGINS_BY_CITY_SQL),
    "peak_login_hours": (q.peak_login_hours, summaries.PEAK_LOGIN_HOURS_SQL),
    "fraud_by_customer": (q.fraud_by_customer, summaries.FRAUD_BY_CUSTOMER_SQL),
    "fraud_by_device": (q.fraud_by_device, summaries.FRAUD_BY_DEVICE_SQL),
    "fraud_by_ip": (q.fraud_by_ip, summaries.FRAUD_BY_IP_SQL),
    "fraud_by_day": (q.fraud_by_day, summaries.FRAUD_BY_DAY_SQL),
    "account_analytics": (q.account_analytics, marts.ACCOUNT_ANALYTICS_SQL),
    "transaction_analytics": (q.transaction_analytics, marts.TRANSACTION_ANALYTICS_SQL),
    "loan_analytics": (q.loan_analytics, marts.LOAN_ANALYTICS_SQL),
    "kyc_analytics": (q.kyc_analytics, marts.KYC_ANALYTICS_SQL),
    "fraud_analytics": (q.fraud_analytics, marts.FRAUD_ANALYTICS_SQL),
    "customer_360_summary": (q.customer_360_summary, analytics.CUSTOMER_360_SUMMARY_SQL),
    "fraud_transaction_match": (q.fraud_transaction_match, analytics.FRAUD_TRANSACTION_MATCH_SQL),
    "kyc_expiring_soon": (q.kyc_expiring_soon, analytics.KYC_EXPIRING_SOON_SQL),
    "overdue_loans_by_city": (q.overdue_loans_by_city, analytics.OVERDUE_LOANS_BY_CITY_SQL),
    "monthly_transaction_pivot": (q.monthly_transaction_pivot, analytics.MONTHLY_TRANSACTION_PIVOT_SQL),
    "loan_portfolio_rollup": (q.loan_portfolio_rollup, analytics.LOAN_PORTFOLIO_ROLLUP_SQL),
    "top_fraud_customers": (q.top_fraud_customers, analytics.TOP_FRAUD_CUSTOMERS_SQL),
    "transaction_velocity": (q.transaction_velocity, analytics.TRANSACTION_VELOCITY_SQL),
    "login_failure_streaks": (q.login_failure_streaks, analytics.LOGIN_FAILURE_STREAKS_SQL),
    "fraud_prior_session": (q.fraud_prior_session, analytics.FRAUD_PRIOR_SESSION_SQL),
    "customer_risk_profile": (q.customer_risk_profile, analytics.CUSTOMER_RISK_PROFILE_SQL),
    "dormant_accounts": (q.dormant_accounts, analytics.DORMANT_ACCOUNTS_SQL),
    "merchant_spend_by_category": (q.merchant_spend_by_category, analytics.MERCHANT_SPEND_BY_CATEGORY_SQL),
    "data_quality_report": (q.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    "duplicate_key_report": (q.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    "orphan_references": (q.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    "validate_landing_files": (q.validate_landing_files, quality.VALIDATE_LANDING_FILES_SQL),
    "flatten_market_quotes": (q.flatten_market_quotes, market.FLATTEN_MARKET_QUOTES_SQL),
    "resolve_customer_identities": (q.resolve_customer_identities, identity.CUSTOMER_IDENTITIES_SQL),
    "loan_repayment_calendar": (q.loan_repayment_calendar, repayments.LOAN_REPAYMENT_CALENDAR_SQL),
    "customer_state_at_transaction": (q.customer_state_at_transaction, history.CUSTOMER_STATE_SQL),
    "customer_timeline": (q.customer_timeline, history.CUSTOMER_TIMELINE_SQL),
    "card_in_two_cities": (q.card_in_two_cities, history.CARD_IN_TWO_CITIES_SQL),
    "latest_market_quotes": (q.latest_market_quotes, market.LATEST_MARKET_QUOTES_SQL),
}

# Reports whose row order is part of the result.
ORDERED = {"logins_by_device", "peak_login_hours", "fraud_by_device", "fraud_by_ip", "top_fraud_customers"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_sample(spark, sf_small, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf_small), sf_small, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_dir), odd_dir, sql, ordered=name in ORDERED)
