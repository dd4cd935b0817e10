"""Byte-level BPE encoding and decoding in linear time.

Byte-pair merging always ends in the one token sequence whose neighbours are
all *compatible*: merging the bytes of two neighbours alone gives these two
tokens again.  So a piece of text is encoded from left to right with the
longest vocabulary entry that is compatible with the token before it,
stepping back to a shorter one where the rest cannot be completed.  Dead ends
are remembered by position, so no position is tried twice.

Bytes are mapped to Latin-1 characters for the trie of vocabulary entries.
Compatibility of token pairs and encodings of frequent pieces are memoised for
each worker, which drops them when it turns to other work.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import weakref

import ahocorasick
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BREAK = re.compile(r" (?=\S)")
#: Above every id; two ids make one key.
PAIR_BASE = 1 << 24
#: Entries that a worker keeps of its memos, about 200 bytes each.
PAIR_ENTRIES, PIECE_ENTRIES, SPACED_ENTRIES = 400_000, 100_000, 600_000
MARKS = ",.!?;:"


def merge_bytes(piece: str, ranks: dict[str, int]) -> list[str]:
    """Plain byte-pair merging of a short Latin-1 string: join the lowest-ranked neighbours until none is left."""
    parts, none = list(piece), len(ranks) + (1 << 32)
    scores = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while scores and (best := min(scores)) < none:
        at = scores.index(best)
        parts[at:at + 2] = [joined := parts[at] + parts[at + 1]]
        del scores[at]
        if at:
            scores[at - 1] = ranks.get(parts[at - 1] + joined, none)
        if at < len(scores):
            scores[at] = ranks.get(joined + parts[at + 1], none)
    return parts


class Memo(dict):
    """Computes missing values and keeps at most ``entries`` of them, those used last."""

    def __init__(self, compute, entries: int):
        self.compute, self.half, self.before = compute, entries // 2, {}

    def __missing__(self, key):
        value = self.before.pop(key, None)
        if value is None:
            value = self.compute(key)
        # a word with a mark after it is quickly made of the two
        if isinstance(key, int) or len(key) <= 64 and (len(key) == 1 or key[-1] not in MARKS):
            if len(self) >= self.half:
                self.before = dict(self)
                self.clear()
            self[key] = value
        return value


class BytePairCodec:
    """Encodes and decodes with a vocabulary given as the content of a rank file (base64 token, space, rank)."""

    def __init__(self, rank_file: bytes, split_pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        self.split = regex.compile(split_pattern).findall
        self.letters_are_pieces = split_pattern == SPLIT_PATTERN
        self.trie = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.trie.add_word(token, rank)
        self.longest = max(map(len, self.ranks))
        # a proxy, so that the memos go at once with the codec instead of waiting for the garbage collector
        own = weakref.proxy(self)
        self.pairs = Memo(lambda pair: own.compatible(pair), PAIR_ENTRIES)
        self.pieces = Memo(lambda piece: own.packed(piece), PIECE_ENTRIES)
        self.spaced = Memo(lambda chunk: own.encode_spaced(chunk), SPACED_ENTRIES)

    def compatible(self, pair: int) -> bool:
        """Whether merging the bytes of two tokens together gives just these two tokens again."""
        before, token = (self.tokens[x].decode("latin-1") for x in divmod(pair, PAIR_BASE))
        return merge_bytes(before + token, self.ranks) == [before, token]

    def encode_piece(self, text: str) -> list[int]:
        """Ids of one Latin-1 string, without splitting it first."""
        rank_of, pairs, longest_prefix, reach = self.ranks.get, self.pairs, self.trie.longest_prefix, self.longest
        if (whole := rank_of(text)) is not None:
            return [whole]
        end, dead = len(text), bytearray(len(text) + 1)
        ids, ends, at = [], [0], 0
        length = longest_prefix(text[:reach])
        while at < end:
            while length:
                token = rank_of(text[at:at + length])
                if token is not None and not dead[at + length] and (not ids or pairs[ids[-1] * PAIR_BASE + token]):
                    break
                length -= 1
            if length:
                ids.append(token)
                at += length
                ends.append(at)
                length = longest_prefix(text[at:at + reach])
            elif not ids:
                raise ValueError("the vocabulary lacks single bytes of this text")
            else:  # nothing fits here: take back the last token and try shorter ones in its place
                dead[at] = 1
                ids.pop()
                ends.pop()
                length, at = at - ends[-1] - 1, ends[-1]
        return ids

    def packed(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode("utf-8", "replace").decode("latin-1"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_chunk(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode_spaced(self, chunk: str) -> bytes:
        """Ids of a space and what follows it; letters with at most one mark after them need no pattern."""
        if self.letters_are_pieces:
            if chunk.isalpha():
                return self.packed(" " + chunk)
            if chunk[-1] in MARKS and chunk[:-1].isalpha():
                return self.spaced[chunk[:-1]] + self.pieces[chunk[-1]]
        return self.encode_chunk(" " + chunk)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers; special tokens are ordinary text.

        ``SPLIT_PATTERN`` always starts a new piece at a space before a visible
        character, so the chunks between such spaces are encoded (and memoised)
        on their own.
        """
        if not self.letters_are_pieces:
            return self.encode_chunk(text)
        first, *rest = CHUNK_BREAK.split(text)
        return self.encode_chunk(first) + b"".join(map(self.spaced.__getitem__, rest))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(packed).cast("I").tolist()))


class Vocabulary:
    """A rank file and, once a worker needs it, its codec.

    As part of the broadcast value the codec serves all tasks of a job in one
    worker and goes with it, so later jobs do not find its memos in their way.
    """

    def __init__(self, rank_file: bytes, split_pattern: str):
        self.source, self.made = (rank_file, split_pattern), None

    def codec(self) -> BytePairCodec:
        if self.made is None:
            self.made = BytePairCodec(*self.source)
        return self.made


def shared_vocabulary(spark: SparkSession, path: str, split_pattern: str = SPLIT_PATTERN) -> Broadcast:
    """The ``Vocabulary`` of a rank file, read once by the driver and sent to every executor (its size is fixed, under a few MB)."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(Vocabulary(f.read(), split_pattern))


def encode_texts(docs: DataFrame, vocabulary: str, split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` (``doc_id, text``) as token ids: ``doc_id, ids`` (binary: little-endian unsigned 32-bit integers).

    Null and empty texts have no ids; repeated rows and null ids stay.
    """
    shared = shared_vocabulary(docs.sparkSession, vocabulary, split_pattern)
    encode = F.udf(lambda text: shared.value.codec().encode(text or ""), "binary", useArrow=False)
    return docs.select("doc_id", encode("text").alias("ids"))


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The reverse of ``encode_texts``: ``doc_id, text``; bytes that are no UTF-8 become U+FFFD."""
    shared = shared_vocabulary(encoded.sparkSession, vocabulary)
    decode = F.udf(lambda ids: shared.value.codec().decode(ids or b"").decode("utf-8", "replace"), "string", useArrow=False)
    return encoded.select("doc_id", decode("ids").alias("text"))


def round_trip(docs: DataFrame, vocabulary: str, split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Digests of every text's ids and of the bytes they decode to: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    shared = shared_vocabulary(docs.sparkSession, vocabulary, split_pattern)

    def digests(text: str | None):
        c = shared.value.codec()
        ids = c.encode(text or "")
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(c.decode(ids)).hexdigest()

    result = F.udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string", useArrow=False)
    return docs.select("doc_id", result("text").alias("r")).select("doc_id", "r.*")
