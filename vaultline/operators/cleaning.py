"""Generic cleaning steps used to build the silver tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: str | Iterable[str], rows_are_copies: bool = False) -> DataFrame:
    """Keep one whole row per key value; all-null keys form one group.

    With ``rows_are_copies`` (rows sharing a key are exact copies, or any one
    of them will do) Spark's ``dropDuplicates`` is used: it keeps the first
    row it meets per key, whole, and lets the optimizer drop every column the
    query does not read, down to the scan.  Otherwise:

    Among rows sharing a key the smallest by the remaining columns in schema
    order (nulls first) is kept, so the choice is repeatable.  It is written
    as ``row_number() == 1`` over the key, which Spark plans with a partial
    group limit before the shuffle: each map task keeps one row per key, so
    one very hot key (or a flood of null keys) is cut down inside every map
    task instead of landing whole in one task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if rows_are_copies:
        return df.dropDuplicates(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    order = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in others])
    return df.withColumn("_pick", F.row_number().over(order)).where(F.col("_pick") == 1).drop("_pick")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in one projection; names not present are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def gender_from_first_name(name: str | Column, gender: str | Column,
                           male: Iterable[str], female: Iterable[str]) -> Column:
    """'Male' / 'Female' when the first space-separated token of the name is a
    listed first name (exact, case-sensitive), else the recorded gender."""
    name = F.col(name) if isinstance(name, str) else name
    gender = F.col(gender) if isinstance(gender, str) else gender
    first = F.substring_index(name, " ", 1)
    male, female = list(male), list(female)
    out = gender
    if female:
        out = F.when(first.isin(female), F.lit("Female")).otherwise(out)
    if male:
        out = F.when(first.isin(male), F.lit("Male")).otherwise(out)
    return out
