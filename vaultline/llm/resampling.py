"""Importance resampling: draws the documents that look most like a target corpus.

Words are split off by an untrained pre-tokeniser over text with A-Z in lower
case.  A feature is a run of one to three words, known by the CRC-32 of its
bytes modulo 10,000.  A bucket's gain tells how much more frequent it is in the
target than in the documents, in thousandths of a natural logarithm; a
document's weight is the sum of its gains.  Seeded Gumbel noise turns picking
the highest scores into sampling without replacement by importance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from vaultline.llm.storage import stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAP = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
BUCKETS, LONGEST = 10_000, 3
#: Bytes that are split at once, so that a long text needs little memory.
PIECE = 1_000_000

splitter = Split(Regex(WORD), "removed", invert=True)


def pieces(text: bytes) -> Iterator[bytes]:
    """The text in parts of about ``PIECE`` bytes, cut between words."""
    start = 0
    while start < len(text):
        gap = GAP.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def feature_buckets(text: str | None) -> tuple[int, bytes]:
    """Number of words, and the bucket of every feature as unsigned 16-bit integers."""
    n_words, before, found = 0, [], []
    for piece in pieces((text or "").encode().lower()):
        # one character for each byte, so that offsets count bytes
        offsets = [pair for _, pair in splitter.pre_tokenize_str(piece.decode("latin-1"))]
        words = before + [piece[start:end] for start, end in offsets]
        known, n_words = len(before), n_words + len(offsets)
        # the checksum of a window goes on from that of the window without its last word
        tails, windows = [b" " + word for word in words], list(map(crc32, words))
        found.append(windows[known:])
        for n in range(1, LONGEST):
            windows = list(map(crc32, tails[n:], windows))
            found.append(windows[max(known - n, 0):])
        before = words[1 - LONGEST:]
    return n_words, b"".join((np.array(part, np.uint32) % BUCKETS).astype(np.uint16).tobytes() for part in found)


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How often each bucket occurs in ``features``; one number for each bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_py(), np.uint16), minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    s_all, t_all = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs`` (``doc_id, text``).

    ``rank`` numbers the drawn documents from the highest score down: ``percent``
    of a hundred of those with at least ``min_words`` words; the others have
    none.  Equal scores go by the smaller id.  Null and empty texts have no
    features and weigh 0.  Each repeated row counts and can be drawn, ids being
    equal in any order; rows without an id share one draw of noise.  Without any
    target text, every weight compares with an even spread over the buckets.
    """
    features = F.udf(feature_buckets, "n_words long, buckets binary", useArrow=False)
    split = stored(docs.select("doc_id", features("text").alias("f")).select("doc_id", "f.*"))
    wanted = target.select(features("text").alias("f")).select("f.*")
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(split), bucket_counts(wanted)))
    weight = F.udf(lambda buckets: int(gain.value[np.frombuffer(buckets, np.uint16)].sum()), "long", useArrow=False)
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.log(-F.log((draw + 0.5) / 4294967296.0)) * -1000)
    scored = split.select(
        "doc_id", (F.length("buckets") / 2).cast("long").alias("n_features"), weight("buckets").alias("weight"),
        (F.col("n_words") >= min_words).alias("eligible")).withColumn("score", F.col("weight") + noise)
    # a sort over all tasks; a row's number is its place in its task after all rows of the tasks before
    ordered = stored(scored.orderBy(F.desc("eligible"), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()))
    task = F.shiftright("place", 33)
    sizes = ordered.groupBy(task.alias("task")).agg(F.count("*").alias("n"), F.count_if("eligible").alias("n_eligible"))
    rows_before = sizes.select(
        "task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"),
        F.floor(F.sum("n_eligible").over(Window.partitionBy()) * percent / 100).alias("n_drawn"))
    number = F.col("before") + F.col("place").bitwiseAND(F.lit(2**33 - 1)) + 1
    return ordered.withColumn("task", task).join(F.broadcast(rows_before), "task").select(
        "doc_id", "n_features", "weight", "score", F.when(number <= F.col("n_drawn"), number).alias("rank"))
