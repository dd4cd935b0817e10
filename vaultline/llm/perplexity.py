"""Quality rules with an n-gram perplexity test.

A modified Kneser-Ney model of five-byte sequences is counted by Spark over all
texts, with A-Z in lower case.  An n-gram's key is its bytes as one integer, so
its context and its shorter n-gram are shifts and masks of it, and keys never
collide.  The model is kept as sorted arrays of keys with their log
probabilities and searched by bisection.  Texts whose perplexity lies far
outside the band of their language are rejected: above it stands noise, below
it text that repeats itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.storage import stored

ORDER = 5
#: Bytes looked at together, so that a long text needs little memory.
PIECE = 1 << 20
#: N-grams in one array (about 100 MB); a larger model is applied part by part.
PART = 8_000_000
WINDOW = 5
#: How far a band reaches beyond the middle half of a language's log perplexities, in widths of that half, taken as ``LEAST_WIDTH`` at least.
BAND, LEAST_WIDTH = 1.5, 0.03
#: Further reach for a text of one byte; it falls with the root of the length, as the chance spread does.
SHORT = 1.0
FACTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words in five-word windows that occur at least twice."""
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    found = ids
    for length in range(2, WINDOW + 1):
        if len(found) < 2:
            return 0
        # two windows are equal if they start with equal shorter ones and end with the same word
        kinds, found, counts = np.unique(found[:-1] * len(numbers) + ids[length - 1:], return_inverse=True, return_counts=True)
        if len(kinds) == len(found):
            return 0
    starts = np.flatnonzero(counts[found] > 1)
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + WINDOW, -1)
    return int((np.cumsum(cover) > 0).sum())


def text_facts(text: str | None) -> tuple[int, int, int, int, int]:
    """The columns of ``FACTS``; words are separated by ASCII white space."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (
        len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)), repeated_words(words))


def ngram_keys(text: str | None) -> Iterator[np.ndarray]:
    """The key of the n-gram that ends at each byte; zero bytes stand before the text."""
    raw = np.frombuffer(bytes(ORDER - 1) + (text or "").encode().lower(), np.uint8)
    for start in range(0, len(raw) - ORDER + 1, PIECE):
        part = raw[start:start + PIECE + ORDER - 1].astype(np.int64)
        keys = part[:len(part) - ORDER + 1]
        for i in range(1, ORDER):
            keys = keys << 8 | part[i:len(part) - ORDER + 1 + i]
        yield keys


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``key, n``: how often each n-gram occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(parts):
            keys, n = np.unique(np.concatenate(parts), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                for keys in ngram_keys(text.as_py()):
                    held.append(keys)
                    size += len(keys)
                    if size >= 8 * PIECE:
                        yield counted(held)
                        held, size = [], 0
        if held:
            yield counted(held)

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """What n-grams seen once, twice and more often give up to unseen ones.

    Where too few n-grams are seen up to four times for the estimate, a half.
    """
    seen = counts.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()
    if not all(seen):
        return [0.5] * 3
    share = seen[0] / (seen[0] + 2 * seen[1])
    return [min(max(i - (i + 1) * share * seen[i] / seen[i - 1], 0.0), float(i)) for i in range(1, 4)]


def train(docs: DataFrame) -> DataFrame:
    """``key, log_p`` of every n-gram in ``docs`` (``text``), from all its rows."""
    levels = [stored(count_ngrams(docs))]
    for length in range(ORDER - 1, 0, -1):
        # below the full length, an n-gram counts the different bytes that stand before it
        levels.append(stored(levels[-1].groupBy(F.col("key").bitwiseAND(F.lit(256**length - 1)).alias("key")).agg(F.count("*").alias("n"))))
    shorter = None
    for length, counts in enumerate(reversed(levels), 1):
        given = discounts(counts)
        # a context has at most 256 continuations
        context = Window.partitionBy(F.shiftright("key", 8))
        discount = F.when(F.col("n") == 1, given[0]).when(F.col("n") == 2, given[1]).otherwise(given[2])
        level = counts.withColumn("d", discount).select(
            "key", ((F.col("n") - F.col("d")) / F.sum("n").over(context)).alias("own"), (F.sum("d").over(context) / F.sum("n").over(context)).alias("rest"))
        if shorter is None:
            level = level.withColumn("p_shorter", F.lit(1 / 256))
        else:
            level = level.withColumn("short", F.col("key").bitwiseAND(F.lit(256**(length - 1) - 1))).join(shorter, "short")
        shorter = level.select(F.col("key").alias("short"), (F.col("own") + F.col("rest") * F.col("p_shorter")).alias("p_shorter"))
    return stored(shorter.select(F.col("short").alias("key"), F.log("p_shorter").cast("float").alias("log_p")))


def with_log_probability(docs: DataFrame, model: DataFrame) -> DataFrame:
    """``docs`` with ``log_p``, the log probability of ``text``.

    The model goes to the executors in parts of at most about ``PART`` n-grams;
    each part adds what its n-grams contribute, so that any size is exact.
    """
    parts = math.ceil(model.count() / PART)
    docs = docs.withColumn("log_p", F.lit(0.0))
    for number in range(parts):
        part = model.filter(F.pmod(F.xxhash64("key"), F.lit(parts)) == number).toArrow().sort_by("key")
        shared = docs.sparkSession.sparkContext.broadcast((part["key"].to_numpy(), part["log_p"].to_numpy()))

        def log_probability(text, shared=shared):
            known, logs = shared.value
            total = 0.0
            for keys in ngram_keys(text):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                total += float(logs[at].sum(where=known[at] == keys, dtype=np.float64))
            return total

        docs = docs.withColumn("log_p", F.col("log_p") + F.udf(log_probability, "double", useArrow=False)("text"))
        if number < parts - 1:
            docs = stored(docs)
    return docs


def check_quality(docs: DataFrame, base_failed: Column | None = None) -> DataFrame:
    """One row for every row of ``docs`` (``doc_id, text, lang``): the columns of
    ``FACTS``, ``base_failed``, ``perplexity`` for each byte, and ``kept``.

    By default a text fails the base rules with under 10 words, or if more than
    a fifth of its words stand in repeated windows.  It is kept if it passes
    them and its perplexity lies in the band of its language; rows without a
    language share one band.  Null texts count as empty, which have no
    perplexity and fail.  Repeated rows count each.
    """
    if base_failed is None:
        base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    docs = docs.select("doc_id", "text", "lang")
    scored = with_log_probability(docs, train(docs))
    length = F.octet_length("text")
    measured = stored(scored.select(
        "doc_id", "lang", F.udf(text_facts, FACTS, useArrow=False)("text").alias("f"),
        F.when(length > 0, -F.col("log_p") / length).alias("surprise"), F.try_divide(F.lit(SHORT), F.sqrt(length)).alias("slack"),
    ).select("doc_id", "lang", "surprise", "slack", "f.*").withColumn("base_failed", base_failed))
    quartiles = measured.filter("not base_failed").groupBy("lang").agg(F.percentile_approx("surprise", [0.25, 0.75], 10_000).alias("q"))
    width = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_WIDTH)) * BAND
    bands = quartiles.select(F.col("lang").alias("band_lang"), (F.col("q")[0] - width).alias("low"), (F.col("q")[1] + width).alias("high"))
    inside = F.coalesce(F.col("surprise").between(F.col("low") - F.col("slack"), F.col("high") + F.col("slack")), F.lit(False))
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"), F.exp("surprise").alias("perplexity"), "lang")
