"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves a bounded sample of the vectors again and again, along the
line between two random ones.  Every vector then belongs to one leaf of each
tree.  A query walks all trees at once: a shared priority queue holds the
branches not taken, nearest to the query first, until the leaves it has
reached hold enough vectors.  Their exact inner products decide the result.

Leaves next to each other are stored in shards of bounded size; a query visits
only the shards of its leaves.  A leaf larger than a shard is spread over
several.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.storage import stored

SHARD_ROWS = 50_000
QUERY_ROWS = 50_000


def usable(vector: Column, size: int | None = None) -> Column:
    """Whether a vector has finite parts only, not all zero, and the given length."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    right = finite & F.exists(vector, lambda x: x != 0)
    return F.coalesce(right if size is None else right & (F.size(vector) == size), F.lit(False))


@dataclass
class Forest:
    """Perfect binary trees; node i has the children 2i+1 and 2i+2, and leaves are counted from the left."""
    normals: np.ndarray  # tree, inner node, dimension
    cuts: np.ndarray  # tree, inner node
    depth: int

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
        draw, inner = np.random.default_rng(seed), 2**depth - 1
        normals, cuts = np.zeros((trees, inner, sample.shape[1])), np.zeros((trees, inner))
        for tree in range(trees):
            parts = [np.arange(len(sample))]
            for node in range(inner):
                part = parts[node]
                if len(part) > 1:
                    a, b = sample[draw.choice(part, 2, replace=False)]
                    normal = a - b if (a != b).any() else draw.normal(size=sample.shape[1])
                    normals[tree, node] = normal / np.linalg.norm(normal)
                    at = sample[part] @ normals[tree, node]
                    cuts[tree, node] = np.median(at)
                    parts += [part[at <= cuts[tree, node]], part[at > cuts[tree, node]]]
                else:
                    parts += [part, part[:0]]
        return cls(normals, cuts, depth)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.empty((len(vectors), len(self.cuts)), np.int32)
        for tree, (normals, cuts) in enumerate(zip(self.normals, self.cuts)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, normals[node]) > cuts[node])
            out[:, tree] = node - len(cuts)
        return out

    def search(self, vector: np.ndarray, counts: np.ndarray, enough: float) -> list[tuple[int, int]]:
        """(tree, leaf) in the order of the shared queue, until their rows add up to ``enough``."""
        margins, inner = self.normals @ vector - self.cuts, self.cuts.shape[1]
        queue, found = [(-math.inf, tree, 0) for tree in range(len(self.cuts))], []
        while queue and enough > 0:
            far, tree, node = heapq.heappop(queue)
            if node >= inner:
                found.append((tree, node - inner))
                enough -= counts[tree, node - inner]
                continue
            margin = float(margins[tree, node])
            heapq.heappush(queue, (max(far, margin), tree, 2 * node + 1))
            heapq.heappush(queue, (max(far, -margin), tree, 2 * node + 2))
        return found


def place_leaves(counts: np.ndarray, shard_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First shard and number of shards of each (tree, leaf); neighbouring leaves share a shard while it has room."""
    first, several = np.zeros(counts.shape, np.int64), np.ones(counts.shape, np.int64)
    shard = 0
    for tree, row in enumerate(counts):
        held = 0
        for leaf, n in enumerate(row):
            if held and held + n > shard_rows:
                shard, held = shard + 1, 0
            first[tree, leaf], several[tree, leaf] = shard, max(1, math.ceil(n / shard_rows))
            shard, held = shard + several[tree, leaf] - 1, held + n
        shard += 1
    return first, several


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 4, leaf_rows: int = 500, search_share: float = 1.6,
            sample_rows: int = 20_000, seed: int = 5) -> DataFrame:
    """The ``k`` nearest found of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` and ``queries`` hold ``vec_id, embedding``; a query never finds
    its own id.  Nearest means the largest inner product (in double precision),
    ties go to the smaller id.  Vectors that are null, zero or hold null or
    non-finite parts take no part, nor do those of another length than most.

    ``search_share`` sets how many rows the visited leaves of all trees hold
    together, as a share of all rows; a row counts once for each tree.  The
    forest is fitted to about ``sample_rows`` vectors, all others are sorted in.
    Where few rows are left, every one is compared.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter(usable(F.col("vector")))
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, total = (sizes["size"], sizes["count"]) if sizes else (1, 0)
    vectors = vectors.filter(F.size("vector") == size)
    queries = queries.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).filter(usable(F.col("vector"), size))
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < math.ceil(1_000_000 * sample_rows / max(total, 1))
    sample = np.array([r["vector"] for r in vectors.filter(chosen).select("vector").orderBy("vector").collect()]).reshape(-1, size)
    depth = max(0, min(round(math.log2(max(total, 1) / leaf_rows)), int(math.log2(max(len(sample), 1) / 16))))
    context = vectors.sparkSession.sparkContext
    forest = context.broadcast(Forest.fit(sample, trees, depth, seed))

    @F.pandas_udf("array<int>")
    def leaves(batch: pd.Series) -> pd.Series:
        return pd.Series(list(forest.value.leaves(np.stack(batch)))) if len(batch) else pd.Series([], dtype=object)

    placed = stored(vectors.withColumn("leaves", leaves("vector")))
    each = F.posexplode("leaves").alias("tree", "leaf")
    counts = np.zeros((trees, 2**depth), np.int64)
    for r in placed.select(each).groupBy("tree", "leaf").count().collect():
        counts[r["tree"], r["leaf"]] = r["count"]
    plan = context.broadcast((counts, *place_leaves(counts, SHARD_ROWS)))
    few = total <= 4 * k * trees

    @F.pandas_udf("array<struct<shard:long,leaves:array<int>>>")
    def visits(batch: pd.Series) -> pd.Series:
        counts, first, several = plan.value
        out = []
        for vector in batch:
            shards: dict[int, list[int]] = {}
            for tree, leaf in forest.value.search(vector, counts, math.inf if few else search_share * total):
                for shard in range(first[tree, leaf], first[tree, leaf] + several[tree, leaf]):
                    shards.setdefault(int(shard), []).append(leaf)
            out.append([{"shard": shard, "leaves": sorted(found)} for shard, found in shards.items()])
        return pd.Series(out, dtype=object)

    def shard_of(tree: Column, leaf: Column, vec_id: Column) -> Column:
        _, first, several = plan.value
        at = tree * counts.shape[1] + leaf + 1
        start, n = (F.element_at(F.lit(x.ravel().tolist()), at) for x in (first, several))
        return start + F.pmod(F.xxhash64(vec_id), n)

    blocks = max(1, math.ceil(queries.count() / QUERY_ROWS))
    items = placed.select("vec_id", "vector", each).select(
        shard_of(F.col("tree"), F.col("leaf"), F.col("vec_id")).alias("shard"), "vec_id", "vector", "leaf", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.withColumn("visit", F.explode(visits("vector"))).select(
        "visit.shard", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.col("vec_id").alias("query_id"), "vector", "visit.leaves")

    def rerank(rows: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(questions):
            rows = rows.sort_values(["leaf", "vec_id"])
            ids, matrix, leaf = rows["vec_id"].to_numpy(), np.stack(rows["vector"]), rows["leaf"].to_numpy()
            for query_id, vector, leaves in zip(questions["query_id"], questions["vector"], questions["leaves"]):
                a, b = np.searchsorted(leaf, leaves), np.searchsorted(leaf, leaves, side="right")
                scores = np.concatenate([matrix[x:y] @ vector for x, y in zip(a, b)])
                near = np.concatenate([ids[x:y] for x, y in zip(a, b)])
                others = near != query_id
                scores, near = scores[others], near[others]
                rows_at = np.concatenate([np.arange(x, y) for x, y in zip(a, b)])[others]
                if len(scores) > k:  # with all ties of the last place
                    top = scores >= np.partition(scores, len(scores) - k)[len(scores) - k] - 1e-9 * np.abs(scores).max()
                    rows_at, near = rows_at[top], near[top]
                scores = (matrix[rows_at] * vector).sum(axis=1)  # the same sum for equal vectors, to the last bit
                best = np.lexsort((near, -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": near[best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    best = items.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(rerank, "query_id long, vec_id long, score double")
    once = best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
