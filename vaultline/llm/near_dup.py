"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its five-word shingles.  Its signature has 32 MinHash
values of 16 bits, cut into 8 chunks of 4.  Documents whose signatures differ
in at most 15 values differ in at most one value of some chunk (pigeonhole),
so each chunk gives one key for each value that may be wrong, made of the
other three.  All pairs under that distance share a key; a pair of similarity
0.75 is missed with a chance of about 2 in 100,000.

Documents with the same set are one class, of which only the smallest id goes
on.  Within the documents of a key, a finer sketch tells how similar two of
them are.  In a first round, those that seem similar are linked along a tree
instead of in all pairs.  A second round takes every possible pair that the
confirmed links of the first have not connected.  Each link is confirmed on the
full shingle sets.  A key with very many documents is compared in tiles of
bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.storage import stored
from vaultline.operators.graph import connected_components

SHINGLE_WORDS = 5
VALUES, CHUNK, BINS = 32, 4, 512
SIMILAR = 0.75
#: A sketch estimate this many standard deviations below the threshold rules a link out.
DEVIATIONS = 4
#: Up to this many ids (about 50 MB) are sent to all executors instead of moving every text.
BROADCAST_IDS = 2_000_000
#: Documents of one key that are compared in one tile, at most about twice as many.
TILE = 1_000

_draw = np.random.default_rng(20_240_229)
FACTORS = _draw.integers(1, 2**63, VALUES, dtype=np.uint64) | np.uint64(1)
OFFSETS = _draw.integers(0, 2**63, VALUES, dtype=np.uint64)
PLACES = _draw.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all others."""
    h = (h ^ h >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ h >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ h >> np.uint64(33)


def powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(max(n, 1) - 1, base, np.uint64)]))


class Powers:
    """Powers of the hash base and of its inverse, kept for texts of usual length."""
    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(cls.up):
            return cls.up[:n], cls.down[:n]
        made = powers(BASE, n), powers(INVERSE, n)
        if n <= 1 << 20:
            cls.up, cls.down = made
        return made


def shingle_hashes(text: str | None) -> np.ndarray:
    """The distinct 64-bit hashes of a text's shingles, sorted.

    Words are separated by white space (0x20, 0x09 to 0x0D), with A-Z in lower
    case.  Fewer than five words make one shingle; no words, none.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    gap = np.concatenate([[True], (raw == 32) | ((raw >= 9) & (raw <= 13)), [True]])
    edge = np.flatnonzero(gap[1:] != gap[:-1])
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.empty(0, np.uint64)
    up, down = Powers.get(len(raw))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up)])
    words = mixed((total[end] - total[start]) * down[start])
    n = max(len(words) - SHINGLE_WORDS + 1, 1)
    shingles = np.full(n, min(len(words), SHINGLE_WORDS), np.uint64)
    for place, factor in enumerate(PLACES[:len(words)]):
        shingles = shingles + words[place:place + n] * factor
    return np.unique(mixed(shingles))


def fingerprint(text: str | None):
    """Set size, id of the set, keys, signature and sketch of one text."""
    hashes = shingle_hashes(text)
    if not len(hashes):
        return 0, None, None, None, None
    least = mixed(np.array([(hashes * a + b).min() for a, b in zip(FACTORS, OFFSETS)]))
    signature = (least & np.uint64(0xFFFF)).astype(np.uint16)
    keys = []
    for at in range(0, VALUES, CHUNK):
        for wrong in range(at, at + CHUNK):
            key = wrong
            for i in range(at, at + CHUNK):
                key = key if i == wrong else key << 16 | int(signature[i])
            keys.append(key)
    bins = (hashes >> np.uint64(55)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    sketch = np.zeros(BINS, np.uint8)
    sketch[bins[first]] = (hashes[first] % np.uint64(255)).astype(np.uint8) + 1
    return len(hashes), hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(), keys, signature.tobytes(), sketch.tobytes()


def links_within(key: int, rows: pd.DataFrame, first_round: bool) -> Iterator[tuple[int, int]]:
    """Pairs of one key's documents to confirm.

    First round: a tree over those that seem similar.  Then: all that may be
    similar and have different labels.
    """
    ids, sizes, labels = (rows[c].to_numpy() for c in ("doc_id", "n_shingles", "label"))
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint8).reshape(-1, BINS)
    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, VALUES)
    filled, tree = sketches > 0, labels.copy()
    for i in range(len(ids) - 1):
        fits = (np.minimum(sizes[i], sizes[i + 1:]) * 4 >= np.maximum(sizes[i], sizes[i + 1:]) * 3) & (tree[i + 1:] != tree[i])
        others = np.flatnonzero(fits) + i + 1
        if not len(others):
            continue
        bins = (filled[others] | filled[i]).sum(axis=1)
        alike = ((sketches[others] == sketches[i]) & filled[i]).sum(axis=1) / bins
        if first_round:
            for j in others[alike >= SIMILAR]:
                if tree[i] != tree[j]:
                    yield ids[i], ids[j]
                    tree[tree == tree[j]] = tree[i]
        else:
            # the bins are a sample of both sets' shingles, often a large part of them
            part = np.minimum(bins * (1 + SIMILAR) / (sizes[i] + sizes[others]), 1)
            spread = np.sqrt(SIMILAR * (1 - SIMILAR) / bins * (1 - part))
            others = others[alike >= SIMILAR - DEVIATIONS * spread - 0.01]
            # of all keys that a pair shares, only the first one reports it
            equal = (signatures[others] == signatures[i]).reshape(len(others), VALUES // CHUNK, CHUNK)
            chunk = (equal.sum(axis=2) >= CHUNK - 1).argmax(axis=1)
            wrong = (~equal[np.arange(len(others)), chunk]).argmax(axis=1)
            yield from ((ids[i], ids[j]) for j in others[chunk * CHUNK + wrong == key >> 48])


def compare(first_round: bool):
    """Applies ``links_within`` to each run of equal (key, tile) in sorted rows."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        keys, tiles = rows["key"].to_numpy(), rows["tile"].to_numpy()
        cuts = [0, *(np.flatnonzero((np.diff(keys) != 0) | (np.diff(tiles) != 0)) + 1), len(rows)]
        found = [pair for a, b in zip(cuts, cuts[1:]) for pair in links_within(int(keys[a]), rows.iloc[a:b], first_round)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (held["key"] == held["key"].iloc[-1]) & (held["tile"] == held["tile"].iloc[-1])
            if not last.all():
                yield links(held[~last])
                held = held[last].reset_index(drop=True)
        if held is not None and len(held):
            yield links(held)

    return run


def candidate_links(prints: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Pairs (a, b), a before b, of documents that may be similar, from one row per class.

    ``labels`` (``doc_id, label``) tells which documents are connected already.
    """
    label = F.col("doc_id") if labels is None else F.coalesce("label", "doc_id")
    prints = (prints if labels is None else prints.join(labels, "doc_id", "left")).withColumn("label", label)
    keyed = prints.select("doc_id", "label", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("count"), F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    members = keyed.select("doc_id", "key").join(shared.select("key", "count"), "key").join(prints.select("doc_id", "label", "n_shingles", "signature", "sketch"), "doc_id")
    # n documents in k blocks: every pair of blocks is a tile, and a document goes to the k tiles of its block
    blocks = F.ceil(F.col("count") / TILE).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    tiled = members.withColumn("blocks", blocks).withColumn("tile", F.explode(tiles)).select("key", "tile", "doc_id", "label", "n_shingles", "signature", "sketch")
    return tiled.repartition("key", "tile").sortWithinPartitions("key", "tile", "doc_id").mapInPandas(compare(labels is None), "a long, b long").distinct()


def similar(a: bytes, b: bytes) -> bool:
    """Whether two shingle sets, as sorted hashes, have a similarity of at least 0.75."""
    size = (len(a) + len(b)) // 8
    both = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
    return both * 100 >= (size - both) * 75


def id_set(ids: DataFrame) -> DataFrame:
    """The distinct ``ids``, sent to all executors if they are few enough, so that a join moves no texts."""
    ids = stored(ids.distinct())
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def confirmed(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets have a similarity of at least 0.75."""
    pairs = stored(pairs)
    involved = id_set(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    shingles = F.udf(lambda text: shingle_hashes(text).tobytes(), "binary", useArrow=False)
    sets = stored(docs.join(involved, "doc_id", "left_semi").select("doc_id", shingles("text").alias("hashes")))
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("hashes").alias(f"set_{x}")) for x in "ab")
    alike = F.udf(similar, "boolean", useArrow=False)
    return stored(pairs.join(a, "a").join(b, "b").filter(alike("set_a", "set_b")).select("a", "b").distinct())


def labelled(links: DataFrame) -> DataFrame:
    """``doc_id, label``: the smallest id reachable from each linked document."""
    # both ends of a link meet at its first document
    ends = F.array(*[F.struct(F.col(end).alias("node"), F.col("a").alias("via")) for end in "ab"])
    edges = stored(links.select(F.explode(ends).alias("e")).select("e.*").distinct())
    return connected_components(edges).select(F.col("node").alias("doc_id"), "label")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents linked directly or through others share the smallest id as
    ``component_id``; only that document is ``kept``.  Null and empty texts link
    with nothing.  Repeated rows of one id share its result.  Rows with a null
    id belong to the documents of the same shingles and are kept only where
    there are none.
    """
    docs = docs.select("doc_id", "text")
    prints = stored(docs.select("doc_id", F.udf(fingerprint, "n_shingles long, set_id binary, keys array<long>, signature binary, sketch binary", useArrow=False)("text").alias("f")).select("doc_id", "f.*"))
    classes = prints.filter("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    firsts = prints.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = confirmed(docs, candidate_links(firsts))
    links = links.unionByName(confirmed(docs, candidate_links(firsts, labelled(links))))
    labels = labelled(links).withColumnRenamed("doc_id", "first_id")
    of_class = classes.join(labels, "first_id", "left").select("set_id", F.coalesce("label", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return prints.select("doc_id", "n_shingles", "set_id").join(of_class, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
