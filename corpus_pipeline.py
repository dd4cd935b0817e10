"""Turns the documents table into training tokens, in five stages.

Each stage takes what the one before it kept; ``run`` writes every stage's
result to the shared checkpoint folder and goes on from there, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import bpe, langid, mixing, near_dup, pii
from vaultline.llm.queries import MIX_WEIGHTS, vocabulary
from vaultline.llm.storage import stored


def with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets each document's language; documents without any recognisable text go."""
    found = langid.labelled(docs.select(F.struct("*").alias("doc"), "text"), langid.train(docs)).filter(F.col("language.lang_pred") != langid.UNKNOWN)
    return found.select(*[F.col("language.lang_pred" if c == "lang" else f"doc.{c}").alias(c) for c in docs.columns])


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row for each id and text; different texts without an id or with the same one all stay."""
    # few ids repeat, so that only their rows are moved
    repeated = stored(docs.groupBy("doc_id").count().filter("count > 1").select(F.col("doc_id").alias("repeated_id")))
    if repeated.isEmpty():
        return docs
    same = F.col("doc_id").eqNullSafe(F.col("repeated_id"))
    return docs.join(repeated, same, "left_anti").unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id."""
    docs = without_repeated_rows(docs)
    copies = near_dup.id_set(near_dup.near_duplicates(docs).filter("not kept").select("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return with_length(pii.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their target weights."""
    return with_length(mixing.mixed(docs, MIX_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    return bpe.encode_texts(docs, vocabulary()).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
