import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from vaultline.sources.jdbc import DISCOVERY_QUERIES, convert_types


def test_convert_types_by_name(spark):
    # made-up landed row for the test
    df = spark.createDataFrame([("A1", "12.5", "2025-01-02", "7", "x")],
                               "ACCOUNT_NO string, annual_income string, open_date string, score string, extra string")
    target = T.StructType([
        T.StructField("account_no", T.StringType()), T.StructField("score", T.IntegerType()),
        T.StructField("annual_income", T.DecimalType(18, 2)), T.StructField("open_date", T.DateType()),
        T.StructField("missing", T.StringType()),
    ])
    out = convert_types(df, target)
    assert out.columns == ["account_no", "score", "annual_income", "open_date", "missing"]
    assert tuple(out.collect()[0]) == ("A1", 7, Decimal("12.50"), dt.date(2025, 1, 2), None)


def test_convert_types_refuses_booleans_as_numbers(spark):
    df = spark.createDataFrame([(True,)], "flag boolean")
    with pytest.raises(TypeError):
        convert_types(df, T.StructType([T.StructField("flag", T.IntegerType())]))
    with pytest.raises(TypeError):
        convert_types(spark.createDataFrame([(1,)], "flag int"), T.StructType([T.StructField("flag", T.BooleanType())]))
    assert convert_types(df, T.StructType([T.StructField("flag", T.StringType())])).first()["flag"] == "true"


def test_discovery_queries_name_the_schema():
    for q in DISCOVERY_QUERIES.values():
        assert "'sales'" in q.format(schema="sales")
