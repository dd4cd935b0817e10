"""Market quote documents: nested quotes flattened to rows for landing.

A document carries a list of stock prices and a list of interest rates.  Both
lists become rows of one shape, ``(request_id, quote_time, kind, name,
value)``, in a single pass: the two lists are mapped to that shape and
concatenated per document before one ``inline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.columns import strict_utc_timestamp
from vaultline.sources.schemas import RAW_SCHEMAS

_ROW = "struct<kind:string,name:string,value:double>"


def read_market_documents(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Market documents landed as JSON (one document per file when multi-line)."""
    return spark.read.schema(RAW_SCHEMAS["market_quotes"]).option("multiLine", multiline).json(path)


def flatten_market_quotes(docs: DataFrame) -> DataFrame:
    """One row per stock price and per interest rate of every document."""
    stocks = F.transform(
        F.coalesce(F.col("stocks"), F.array().cast("array<struct<symbol:string,price:bigint>>")),
        lambda s: F.struct(F.lit("stock").alias("kind"), s["symbol"].alias("name"),
                           s["price"].cast("double").alias("value")).cast(_ROW),
    )
    rates = F.transform(
        F.coalesce(F.col("interest_rates"), F.array().cast("array<struct<country:string,rate:double>>")),
        lambda r: F.struct(F.lit("rate").alias("kind"), r["country"].alias("name"),
                           r["rate"].alias("value")).cast(_ROW),
    )
    return docs.select(
        "request_id", strict_utc_timestamp("quote_time").alias("quote_time"), F.inline(F.concat(stocks, rates))
    )


def latest_market_quotes(flat: DataFrame) -> DataFrame:
    """Per (kind, name): the value of the latest quote, ties by greater request_id."""
    latest = flat.groupBy("kind", "name").agg(F.max(F.struct("quote_time", "request_id", "value")).alias("m"))
    return latest.select("kind", "name", "m.value", "m.quote_time", "m.request_id")


FLATTEN_MARKET_QUOTES_SQL = """
SELECT request_id, CASE WHEN regexp_full_match(quote_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN try_strptime(quote_time, '%Y-%m-%d %H:%M:%S') END AS quote_time, kind, name, value
FROM (
  SELECT request_id, quote_time, 'stock' AS kind, s.symbol AS name, s.price::double AS value
  FROM (SELECT request_id, quote_time, unnest(stocks) AS s FROM market_quotes)
  UNION ALL
  SELECT request_id, quote_time, 'rate', r.country, r.rate
  FROM (SELECT request_id, quote_time, unnest(interest_rates) AS r FROM market_quotes))
"""

LATEST_MARKET_QUOTES_SQL = f"""
SELECT kind, name, value, quote_time, request_id FROM ({FLATTEN_MARKET_QUOTES_SQL})
QUALIFY row_number() OVER (PARTITION BY kind, name ORDER BY quote_time DESC NULLS LAST, request_id DESC NULLS LAST) = 1
"""
