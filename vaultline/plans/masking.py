"""A copy of the gold tables for analysts who must not see who a customer is.

Customer ids are replaced by their HMAC-SHA256 under a secret, written in SQL
functions.  The secret reaches the executors as a row of its own, read by a
scalar subquery, so that it stands in no table, plan or event log.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.plans.lake import Lake, in_parallel
from vaultline.sources.schemas import GOLD_NAMES

BLOCK = 64
# Columns that name a customer, a document or a device.
IDENTIFYING = (
    "Customer_Name", "Customer_DOB", "Customer_Phone", "Customer_Email", "Customer_Address", "Account_Number",
    "Nominee_Name", "Document_Number", "Ip_Address", "IP", "Device_Id",
)


def secret_row(spark: SparkSession, secret: bytes) -> DataFrame:
    """The two padded forms of the secret that HMAC hashes with."""
    if len(secret) > BLOCK:
        raise ValueError(f"the secret may have at most {BLOCK} bytes")
    padded = secret.ljust(BLOCK, b"\0")
    row = tuple(bytearray(byte ^ pad for byte in padded) for pad in (0x36, 0x5C))
    return spark.createDataFrame([row], "inner_pad binary, outer_pad binary")


def customer_key(secret: DataFrame, customer_id: str = "Customer_Id") -> Column:
    """HMAC-SHA256 of a customer id in hexadecimal; null stays null."""
    inner = F.unhex(F.sha2(F.concat(secret.select("inner_pad").scalar(), F.encode(customer_id, "UTF-8")), 256))
    return F.sha2(F.concat(secret.select("outer_pad").scalar(), inner), 256)


def mask_customers(table: DataFrame, secret: DataFrame) -> DataFrame:
    """``table`` with ``Customer_Key`` in place of ``Customer_Id`` and without identifying columns."""
    return table.select(*[
        customer_key(secret).alias("Customer_Key") if c == "Customer_Id" else F.col(c) for c in table.columns if c not in IDENTIFYING])


def publish_masked_gold(spark: SparkSession, lake: Lake, secret: bytes | None = None) -> DataFrame:
    """Write a masked copy of each gold table and register it in schema ``<gold schema>_masked``.

    The same secret gives the same keys in every run.  Without one, each run
    takes a new random secret, so that its keys join its own tables only.
    Returns the masked customer table.
    """
    pads = secret_row(spark, secret or secrets.token_bytes(BLOCK))

    def copy(name: str) -> tuple[str, str]:
        gold = spark.read.parquet(lake.latest_path("gold", name))
        return name, lake.write(mask_customers(gold, pads), "masked", name)[0]

    with lake.transaction():
        paths = dict(in_parallel(copy, GOLD_NAMES.values()))
    catalog = Lake(spark, lake.root, f"{lake.schema}_masked")
    for name, path in paths.items():
        catalog.point_catalog(name, path)
    return spark.read.parquet(paths[GOLD_NAMES["customers"]])
