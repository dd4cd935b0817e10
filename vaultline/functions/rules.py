"""Business-rule constants shared by the cleaning and enrichment operators.

All thresholds and vocabularies live in one frozen object so that a job can be
run with other values (``Rules(...)``) without touching operator code.  The
defaults reproduce the bank's published rules as written, including their
quirks (for example a transaction counts as failed unless its code is exactly
``'00'``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Snapshot date of the sample extracts; jobs take it as a parameter.
DEFAULT_SNAPSHOT_DATE = dt.date(2026, 7, 2)

# First names that set Customer_Gender to 'Male' (case-sensitive match on the
# first space-separated token of the customer's name).
MALE_FIRST_NAMES = (
    "Aarav", "Aditya", "Arjun", "Devansh", "Ishaan", "Kabir", "Rahul",
    "Reyansh", "Rohan", "Shaurya", "Siddharth", "Vivaan", "Yash",
)

# First names that set Customer_Gender to 'Female'.
FEMALE_FIRST_NAMES = (
    "Aanya", "Aarohi", "Ananya", "Anika", "Diya", "Isha", "Kavya", "Kiara",
    "Myra", "Neha", "Priya", "Saanvi",
)

# Browsers classed as 'Supported Browser' for digital sessions.
SUPPORTED_BROWSERS = ("Chrome", "Edge", "Firefox", "Safari")

# Device types classed as 'Mobile Device'.
MOBILE_DEVICES = ("Mobile", "Tablet")


@dataclass(frozen=True)
class Rules:
    """Thresholds and vocabularies of the gold enrichments."""

    male_names: tuple[str, ...] = MALE_FIRST_NAMES
    female_names: tuple[str, ...] = FEMALE_FIRST_NAMES
    # transactions
    high_value_amount: int = 50000
    success_codes: tuple[str, ...] = ("00",)
    low_balance: int = 1000
    # accounts
    low_income_max: int = 500000
    medium_income_max: int = 1200000
    premium_income_min: int = 1000000
    premium_score_min: int = 750
    gold_income_min: int = 500000
    gold_score_min: int = 700
    # cards
    high_utilization_pct: int = 80
    # loans
    high_value_loan: int = 1000000
    high_emi: int = 50000
    medium_emi: int = 20000
    # kyc
    expiring_days: int = 30
    match_values: tuple[str, ...] = ("Y",)
    verified_value: str = "Verified"
    # sessions
    supported_browsers: tuple[str, ...] = SUPPORTED_BROWSERS
    mobile_devices: tuple[str, ...] = MOBILE_DEVICES
    desktop_devices: tuple[str, ...] = ("Desktop",)
    no_failure_texts: tuple[str, ...] = ()
    # fraud
    high_risk_score: int = 80
    medium_risk_score: int = 50

    @classmethod
    def corrected(cls) -> Rules:
        """The rules with vocabularies matching the data as it is recorded:
        'Success' is a successful transaction code, 'Yes' a KYC match, the
        text 'None' means no failure, and 'Web' sessions count as desktop.
        Thresholds are unchanged."""
        return cls(success_codes=("00", "Success"), match_values=("Y", "Yes"),
                   desktop_devices=("Desktop", "Web"), no_failure_texts=("None",))


DEFAULT_RULES = Rules()
