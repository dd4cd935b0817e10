"""Customers who are registered more than once.

Every row of a customer gives match keys: its phone number, e-mail address, name
with birth date, and identity documents.  Customers and keys form a graph in
which a key is a node of its own, so a phone number shared by very many customers
adds one link for each of them instead of one for each pair.  Keys of a single
customer link nothing and are left out before the groups are searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.operators.graph import connected_components
from vaultline.session import cut_lineage

PHONE_DIGITS, DOCUMENT_CHARS = 10, 8


def plain_text(column: str) -> Column:
    """Text without regard to case and outer spaces; null if nothing is left."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def match_key(kind: str, value: Column, more: Column | None = None) -> Column:
    """A key with its kind; null if a part of it is."""
    more = F.lit("") if more is None else more
    return F.when(value.isNotNull() & more.isNotNull(), F.struct(F.lit(kind).alias("kind"), value.alias("value"), more.alias("more")))


def keyed(rows: DataFrame, *keys: Column) -> DataFrame:
    """``node, via``: each customer with the keys of its rows."""
    return rows.select(F.col("customer_id").alias("node"), F.explode(F.array(*keys)).alias("via")).where("node is not null and via is not null")


def resolve_customer_identities(customers: DataFrame, kyc: DataFrame) -> DataFrame:
    """One row for each customer id: the smallest id of the same person, and how many ids that person has."""
    ids = customers.where("customer_id is not null").select(F.col("customer_id").alias("node")).distinct()
    digits = F.regexp_replace("phone", "[^0-9]", "")
    number = plain_text("document_number")
    own = keyed(
        customers,
        match_key("phone", F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))),
        match_key("email", plain_text("email")),
        match_key("person", F.regexp_replace(plain_text("full_name"), " +", " "), F.col("dob").cast("string")))
    papers = keyed(kyc, match_key("document", F.when(F.length(number) >= DOCUMENT_CHARS, number), plain_text("document_type")))
    edges = cut_lineage(own.unionByName(papers.join(ids, "node", "left_semi")).distinct())
    shared = edges.groupBy("via").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("via")
    labels = connected_components(cut_lineage(edges.join(shared, "via", "left_semi")))
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    return ids.join(labels.join(sizes, "label"), "node", "left").select(
        F.col("node").alias("Customer_Id"), F.coalesce("label", "node").alias("Person_Id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("Customer_Ids_Of_Person"))


# DuckDB statement of the same result.
CUSTOMER_IDENTITIES_SQL = """
WITH RECURSIVE keys AS (
  SELECT customer_id AS id, 'phone' AS kind, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS a, '' AS b FROM customers
    WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
  UNION SELECT customer_id, 'email', lower(trim(email, ' ')), '' FROM customers WHERE trim(email, ' ') <> ''
  UNION SELECT customer_id, 'person', regexp_replace(lower(trim(full_name, ' ')), ' +', ' ', 'g'), dob::varchar FROM customers
    WHERE trim(full_name, ' ') <> '' AND dob IS NOT NULL
  UNION SELECT customer_id, 'document', lower(trim(document_number, ' ')), lower(trim(document_type, ' ')) FROM kyc
    WHERE length(trim(document_number, ' ')) >= 8 AND trim(document_type, ' ') <> '' AND customer_id IN (SELECT customer_id FROM customers)),
links AS (SELECT DISTINCT x.id AS a, y.id AS b FROM keys x JOIN keys y ON x.kind = y.kind AND x.a = y.a AND x.b = y.b),
reach AS (SELECT DISTINCT customer_id AS a, customer_id AS b FROM customers WHERE customer_id IS NOT NULL
  UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT a AS Customer_Id, min(b) AS Person_Id, count(*) AS Customer_Ids_Of_Person FROM reach GROUP BY a
"""
