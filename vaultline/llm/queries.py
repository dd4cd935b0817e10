"""Runnable corpus queries: each takes a session and the folder of the source tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import bpe, langid, licenses, mixing, near_dup, neighbours, perplexity, pii, quality, resampling, search

MIX_WEIGHTS = [3.0, 1.0, 2.0]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document, decodes it again and gives digests of both."""
    return bpe.round_trip(table(spark, folder, "documents"), vocabulary())


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from two thirds of the labelled ones."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scored = quality.with_features(docs)
    held_out = langid.is_held_out(F.col("doc_id"), 3, 1)
    known = labels.filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = quality.train(scored.join(known, "doc_id"))
    score = model.score(F.col("features"))
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts, a digest and the list of spans."""
    return pii.summarise(pii.find_spans(table(spark, folder, "documents")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from four fifths of them."""
    docs = table(spark, folder, "documents")
    held_out = langid.is_held_out(F.col("doc_id"), 5, 0)
    found = langid.identify(docs, langid.train(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    mix = mixing.mix(table(spark, folder, "documents"), MIX_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "repeats", "part")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies that each document belongs to, and whether it stays."""
    return near_dup.near_duplicates(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most related to every fiftieth one."""
    docs = table(spark, folder, "documents")
    return search.search(docs, docs.filter("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Facts on each document's words and lines, and whether it passes the quality rules."""
    return perplexity.check_quality(table(spark, folder, "documents"))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that looks most like the benchmark texts, drawn by importance."""
    return resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
