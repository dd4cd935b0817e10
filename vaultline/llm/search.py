"""Exact top-k search by BM25 over all words of a query, with block-max WAND.

The documents are cut into shards with an inverted index of their own, built
and stored once.  Scores use document frequencies and lengths of the whole
corpus, so the best of all shards together are the exact result.

Within a shard, similar documents lie side by side in blocks.  A query first
adds up its rarer words.  For its common words, whose lists are long, only the
highest score in each block is added: no document can score more than this
bound.  Only documents whose bound reaches the k-th best score are scored in
full.  Shards are searched in rounds that double in size, and each round starts
from the k-th best score of those before it: later shards score few documents
and hand on few rows.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.llm.storage import stored

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
#: Scores are multiples of this, so that their sums are exact in any order and equal documents tie.
STEP = 2.0**-36
#: Documents and words of one shard, documents of one block, and query words sent to the shards at once.
SHARD_DOCS, SHARD_WORDS, BLOCK, QUERY_WORDS = 10_000, 5_000_000, 64, 2_000_000
#: Share of a shard's documents from which on a word is common.
COMMON = 0.2
SHARD = "round int, n_docs long, n_words long, ids binary, lengths binary, terms binary, sizes binary, docs binary, times binary"
PARTS = "ids", "lengths", "terms", "sizes", "docs", "times"
FOUND = "query_id long, doc_id long, score double"


def tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower().replace("_", " "))


def term_number(word: str) -> int:
    """The 64-bit number that stands for a word."""
    return xxhash.xxh64_intdigest(word.encode("utf-8", "replace")) - 2**63


def narrow(values: np.ndarray) -> np.ndarray:
    """Unsigned integers in the fewest bytes that hold all of them: most of a shard's size are small numbers."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def widths_of(packed: pa.Buffer, n: int) -> np.ndarray:
    """The ``n`` integers that ``narrow`` has made."""
    return np.frombuffer(packed, f"u{len(packed) // n}") if n else np.empty(0, np.uint8)


class ShardWriter:
    """Collects documents and turns them into one row of ``SHARD``: terms, how many documents have each, and these with their counts."""

    def __init__(self):
        self.ids, self.lengths, self.words = array("q"), array("q"), array("i")
        self.numbers: dict[str, int] = defaultdict(count().__next__)

    def add(self, doc_id: int, text: str | None) -> None:
        words = tokens(text)
        self.ids.append(doc_id)
        self.lengths.append(len(words))
        self.words.extend(map(self.numbers.__getitem__, words))

    def is_full(self) -> bool:
        return len(self.ids) >= SHARD_DOCS or len(self.words) >= SHARD_WORDS

    def row(self, shard: int) -> pa.RecordBatch:
        """Ends the collection. Documents with the same most frequent word, thus mostly of one language, and of like length become neighbours."""
        ids, lengths, n_docs, n_terms = np.array(self.ids), np.array(self.lengths), len(self.ids), max(len(self.numbers), 1)
        terms = np.fromiter(map(term_number, self.numbers), np.int64, len(self.numbers))
        # the words take about as much memory as the arrays below
        self.numbers.clear()
        pairs = np.repeat(np.arange(n_docs) * n_terms, lengths)
        pairs += np.array(self.words)
        pairs.sort()
        new = np.flatnonzero(np.concatenate([np.ones(min(len(pairs), 1), bool), pairs[1:] != pairs[:-1]]))
        times, pairs = np.diff(new, append=len(pairs)), pairs[new]
        docs, words = (part.astype(np.int32) for part in np.divmod(pairs, n_terms))
        del pairs, new
        first, leads = np.flatnonzero(lengths), np.zeros(n_docs, np.int64)
        if len(first):
            leads[first] = np.maximum.reduceat(times << 32 | words, np.searchsorted(docs, first)) & 0xFFFFFFFF
        order = np.lexsort((lengths, leads))
        place = np.argsort(order)
        keys = np.argsort(np.argsort(terms))[words]
        keys *= n_docs
        keys += place[docs]
        by_term = np.argsort(keys)
        del keys
        sizes = np.bincount(words, minlength=len(terms))[np.argsort(terms)]
        parts = (ids[order], lengths[order], np.sort(terms), narrow(sizes), narrow(place[docs[by_term]]), narrow(times[by_term]))
        values = [shard.bit_length(), n_docs, int(lengths.sum()), *(part.tobytes() for part in parts)]
        kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 6]
        names = [column.split()[0] for column in SHARD.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)


def build_index(docs: DataFrame) -> DataFrame:
    """The shards of ``docs`` (``doc_id, text``), stored; ``round`` tells when a shard is searched.

    Small partitions are read together, so that shards are full and their
    number follows the number of documents.
    """
    n_tasks = max(math.ceil(docs.count() / SHARD_DOCS), 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, writer = TaskContext.get().partitionId(), ShardWriter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                writer.add(doc_id.as_py(), text.as_py())
                if writer.is_full():
                    yield writer.row(shard)
                    shard, writer = shard + n_tasks, ShardWriter()
        if writer.ids:
            yield writer.row(shard)

    return stored(docs.coalesce(n_tasks).mapInArrow(write, SHARD), "round")


def document_frequencies(index: DataFrame) -> DataFrame:
    """``term, docs``: how many documents have each term."""
    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, docs in zip(batch["terms"], batch["sizes"]):
                terms = np.frombuffer(terms.as_buffer(), np.int64)
                docs = widths_of(docs.as_buffer(), len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(docs)], ["term", "docs"])

    return index.select("terms", "sizes").mapInArrow(sizes, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))


def query_terms(queries: DataFrame, frequencies: DataFrame, n_docs: int) -> DataFrame:
    """``query_id, terms, weights``: the distinct words of each query's text that the corpus has, with their idf."""
    numbers = F.udf(lambda text: list(map(term_number, set(tokens(text)))), "array<long>", useArrow=False)
    used = queries.select("query_id", F.explode(numbers("text")).alias("term"))
    idf = F.log(1 + (n_docs - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    known = used.join(frequencies, "term").select("query_id", F.struct("term", idf.alias("idf")).alias("t"))
    return known.groupBy("query_id").agg(F.collect_list("t").alias("t")).select("query_id", F.col("t.term").alias("terms"), F.col("t.idf").alias("weights"))


class Questions:
    """Queries with their terms as places in ``terms``, and the weight of each term."""

    def __init__(self, rows: list):
        self.ids = np.array([r["query_id"] for r in rows], np.int64)
        self.ends = np.cumsum([len(r["terms"]) for r in rows])
        every = np.concatenate([r["terms"] for r in rows])
        self.terms, first, self.used = np.unique(every, return_index=True, return_inverse=True)
        self.weights = np.concatenate([r["weights"] for r in rows])[first]
        self.used = self.used.astype(np.int32)

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        return zip(self.ids.tolist(), np.split(self.used, self.ends[:-1]))


class Shard:
    """Scores of the terms that the queries use: lists for rare terms, one row each for common ones."""

    def __init__(self, row: dict, questions: Questions, mean_length: float):
        self.ids, lengths, terms = (np.frombuffer(row[part], np.int64) for part in ("ids", "lengths", "terms"))
        sizes = widths_of(row["sizes"], len(terms)).astype(np.int64)
        docs, times = (widths_of(row[part], int(sizes.sum())) for part in ("docs", "times"))
        place = np.minimum(np.searchsorted(questions.terms, terms), len(questions.terms) - 1)
        known = questions.terms[place] == terms
        held = np.repeat(known, sizes)
        place, sizes, self.docs, times = place[known], sizes[known], docs[held], times[held]
        scale = K1 * (1 - B + B * lengths / mean_length)
        # in place, since these are the largest arrays of a search
        self.scores = np.repeat(questions.weights[place], sizes)
        self.scores *= times
        self.scores *= K1 + 1
        self.scores /= times + scale[self.docs]
        self.scores /= STEP
        np.round(self.scores, out=self.scores)
        self.scores *= STEP
        self.starts, self.ends = np.zeros((2, len(questions.terms)), np.int64)
        self.ends[place] = np.cumsum(sizes)
        self.starts[place] = np.cumsum(sizes) - sizes
        common = np.flatnonzero(self.ends - self.starts > COMMON * len(self.ids))
        self.row = np.full(len(questions.terms), -1)
        self.row[common] = np.arange(len(common))
        self.common = np.zeros((len(common), -(-len(self.ids) // BLOCK) * BLOCK))
        for line, term in zip(self.common, common):
            line[self.docs[self.starts[term]:self.ends[term]]] = self.scores[self.starts[term]:self.ends[term]]
        self.tops = self.common.reshape(len(common), -1, BLOCK).max(axis=2)
        # room for the rare words of one query, used again by the next
        self.held = np.empty(0, np.int64), np.empty(0)

    def best(self, terms: np.ndarray, k: int, floor: float = 0.0, skip: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents that reach ``floor``, ties to the smaller id; ``skip`` is left out."""
        row, n_docs = self.row[terms], len(self.ids)
        rare, common = terms[row < 0], row[row >= 0]
        ranges = [slice(a, b) for a, b in zip(self.starts[rare].tolist(), self.ends[rare].tolist()) if a < b]
        total = np.zeros(n_docs)
        if ranges:
            n = sum(r.stop - r.start for r in ranges)
            if n > len(self.held[0]):
                self.held = np.empty(n, np.int64), np.empty(n)
            docs, scores = (np.concatenate([part[r] for r in ranges], out=held[:n]) for part, held in zip((self.docs, self.scores), self.held))
            total = np.bincount(docs, scores, n_docs)
        total[self.ids == skip] = -np.inf

        def full(docs: np.ndarray) -> np.ndarray:
            return total[docs] + self.common[np.ix_(common, docs)].sum(axis=0)

        # a floor from earlier rounds is nearly always the higher one
        if not floor and n_docs > k:
            floor = max(floor, full(np.argpartition(total, -k)[-k:]).min())
        floor = max(floor, STEP)
        bound = total + np.repeat(self.tops[common].sum(axis=0), BLOCK)[:n_docs]
        able = np.flatnonzero(bound >= floor)
        scores = full(able)
        able, scores = able[scores >= floor], scores[scores >= floor]
        top = np.lexsort((self.ids[able], -scores))[:k]
        return self.ids[able[top]], scores[top]


def ranked(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def search_shards(index: DataFrame, rounds: list[int], questions: Questions, mean_length: float, k: int) -> DataFrame:
    """The best documents for ``questions`` of all shards, round by round; more than ``k`` each may be left."""
    spark, answers = index.sparkSession, []
    floors = np.zeros(len(questions.ids))
    for number in rounds:
        shared = spark.sparkContext.broadcast((questions, floors))

        def answer(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked, least = shared.value
            for batch in batches:
                for parts in zip(*map(batch.column, PARTS)):
                    shard = Shard({name: part.as_buffer() for name, part in zip(PARTS, parts)}, asked, mean_length)
                    found = [(query, *shard.best(terms, k, floor, query)) for (query, terms), floor in zip(asked, least.tolist())]
                    columns = np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), *(np.concatenate([f[p] for f in found]) for p in (1, 2))
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["query_id", "doc_id", "score"])

        answers.append(stored(index.filter(F.col("round") == number).select(*PARTS).mapInArrow(answer, FOUND)))
        shared.unpersist()
        if number != rounds[-1]:
            reached = ranked(reduce(DataFrame.union, answers), k).filter(F.col("rank") == k).select("query_id", "score").toPandas()
            order = np.argsort(questions.ids)
            floors = floors.copy()
            floors[order[np.searchsorted(questions.ids, reached["query_id"], sorter=order)]] = reached["score"]
    return reduce(DataFrame.union, answers)


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each query best: ``query_id, rank, doc_id, score``.

    ``docs`` holds ``doc_id, text`` and ``queries`` ``query_id, text``.  Every
    distinct word of a query counts once; a document is no result for the query
    of its own id.  Ties go to the smaller id.  Queries and documents without
    words match nothing; rows without an id are left out.  Repeated documents
    are results of their own; of queries with the same id, one is answered.
    """
    index = build_index(docs.select("doc_id", "text").filter("doc_id is not null"))
    rounds = index.groupBy("round").agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).orderBy("round").collect()
    n_docs, n_words = sum(r["docs"] for r in rounds), sum(r["words"] for r in rounds)
    asked = stored(query_terms(queries.filter("query_id is not null").dropDuplicates(["query_id"]), document_frequencies(index), n_docs))
    n_batches = math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / QUERY_WORDS)
    found = docs.sparkSession.createDataFrame([], FOUND)
    for batch in range(n_batches):
        # as Arrow columns, which take a fraction of the driver's memory that rows of Python numbers need
        columns = asked.filter(F.pmod(F.xxhash64("query_id"), F.lit(n_batches)) == batch).select("query_id", "terms", "weights").toArrow().columns
        if rows := [{"query_id": q.as_py(), "terms": t.values.to_numpy(), "weights": w.values.to_numpy()} for q, t, w in zip(*columns)]:
            found = found.union(search_shards(index, [r["round"] for r in rounds], Questions(rows), n_words / n_docs, k))
    return ranked(found, k).select("query_id", "rank", "doc_id", "score")
