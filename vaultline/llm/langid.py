"""Language identification of spans in mixed-language text.

Training counts letter n-grams per language over a bounded sample of labelled
texts.  To label a text, each word gets one score per language that is known
to use the word's script; the best sequence of languages then follows from
these scores less a penalty for each switch (Viterbi).  Neighbouring words of
one language make a span.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: First and last code points of scripts; letters elsewhere count as one further script.
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF)), "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)), "cyrillic": ((0x400, 0x52F),), "armenian": ((0x530, 0x58F),),
    "hebrew": ((0x590, 0x5FF),), "arabic": ((0x600, 0x77F), (0xFB50, 0xFEFE)), "devanagari": ((0x900, 0x97F),), "bengali": ((0x980, 0x9FF),),
    "tamil": ((0xB80, 0xBFF),), "thai": ((0xE00, 0xE7F),), "georgian": ((0x10A0, 0x10FF),), "hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "kana": ((0x3040, 0x30FF),), "han": ((0x3400, 0x9FFF), (0x20000, 0x3134F)),
}
STARTS, ENDS, NAMES = zip(*sorted((a, b, name) for name, ranges in SCRIPTS.items() for a, b in ranges))
SCRIPT_NAMES = [*SCRIPTS, "other"]
NGRAM_SLOTS = 1 << 16
LONGEST_NGRAM = 4
SWITCH_PENALTY = 8.0
UNKNOWN = "und"
#: Letters of all words whose scores a worker keeps; beyond that it starts afresh.
MEMO_LETTERS = 500_000


def has_letter(word: str) -> bool:
    """Number signs such as ½ and Ⅷ look like letters to ``WORD``, but tell no language."""
    return word.isalpha() or any(map(str.isalpha, word))


def ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all letter n-grams of lower-case words, with marked word ends, and the place of each one's word."""
    points = np.frombuffer(f"${'$'.join(words)}$".encode("utf-32-le"), np.uint32)
    marks = np.cumsum(points == ord("$"), dtype=np.int32)
    slots, places, h = [], [], np.zeros(len(points), np.uint32)
    for n in range(1, LONGEST_NGRAM + 1):
        h = h[:len(points) - n + 1] * np.uint32(1_000_003) + points[n - 1:] + np.uint32(1)
        starts = marks[:len(h)]
        if n == 1:
            inside = points != ord("$")
        else:  # a mark may only be the first or the last character
            inside = marks[n - 2:len(points) - 1] == starts
        slots.append(((h ^ h >> np.uint32(15)) % np.uint32(NGRAM_SLOTS))[inside])
        places.append(starts[inside] - 1)
    return np.concatenate(slots), np.concatenate(places)


def scripts_of(words: list[str]) -> np.ndarray:
    """The script of each word's first letter, as a place in ``SCRIPT_NAMES``."""
    first = np.frombuffer("".join(w[0] for w in words).encode("utf-32-le"), np.uint32)
    at = np.maximum(np.searchsorted(STARTS, first, side="right") - 1, 0)
    known = (first >= np.array(STARTS)[at]) & (first <= np.array(ENDS)[at])
    return np.where(known, np.array([SCRIPT_NAMES.index(name) for name in NAMES])[at], len(SCRIPT_NAMES) - 1)


class LanguageModel:
    """Log probabilities of n-gram slots per language, and the languages of each script."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: dict[str, list[str]]):
        self.languages = languages
        smooth = counts + 0.5
        self.logs = np.log(smooth / smooth.sum(axis=0)).T.copy()
        # how far behind a language is for words of a script that it does not use
        self.behind = np.array([[50.0 * (name in scripts and language not in scripts[name]) for language in languages] for name in SCRIPT_NAMES])
        self.forget()

    def forget(self) -> None:
        self.rows, self.letters, self.table = {}, 0, np.empty((1024, len(self.languages)))

    def scores(self, words: list[str]) -> np.ndarray:
        """The scores of each word for every language; those of words seen before are kept."""
        if self.letters > MEMO_LETTERS:
            self.forget()
        new = [word for word in dict.fromkeys(words) if word not in self.rows]
        if new:
            start, end = len(self.rows), len(self.rows) + len(new)
            if end > len(self.table):
                self.table = np.concatenate([self.table[:start], np.empty((2 * end - start, len(self.languages)))])
            self.table[start:end] = self.word_scores(new)
            self.rows.update(zip(new, range(start, end)))
            self.letters += sum(map(len, new))
        return self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """For each word and language the mean log probability of the word's n-grams times its length, up to 12."""
        slots, places = ngrams(words)
        sums = np.stack([np.bincount(places, logs[slots], len(words)) for logs in self.logs], axis=1)
        lengths = np.minimum(np.fromiter(map(len, words), np.int64, len(words)), 12)
        scores = sums * (lengths / np.bincount(places, minlength=len(words)))[:, None] - self.behind[scripts_of(words)]
        return scores - scores.max(axis=1, keepdims=True)

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Language of each word: the highest sum of scores less the penalty for each switch."""
        first = int(scores.sum(axis=0).argmax())
        # the most that any stretch gains by leaving the overall best language; up to the penalty no switch pays
        others = scores.copy()
        others[:, first] = -np.inf
        gain = np.cumsum(np.maximum(others.max(axis=1) - scores[:, first], -1e6), dtype=np.float64)
        if (gain - np.minimum.accumulate(np.append(0.0, gain[:-1]))).max() <= SWITCH_PENALTY:
            return np.full(len(scores), first)
        first_row, *rows = scores.tolist()
        value, before = first_row, []
        for row in rows:
            before.append(value)
            switched = max(value) - SWITCH_PENALTY
            value = [(v if v >= switched else switched) + score for v, score in zip(value, row)]
        at = value.index(max(value))
        path = [at]
        for value in reversed(before):
            if value[at] < (top := max(value)) - SWITCH_PENALTY:
                at = value.index(top)
            path.append(at)
        return np.array(path[::-1])

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, language) of each span, in characters."""
        found = [m for m in WORD.finditer(text) if has_letter(m[0])]
        if not found:
            return []
        path = self.best_path(self.scores([m[0].lower() for m in found]))
        cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
        return [(found[a].start(), found[b - 1].end(), self.languages[path[a]]) for a, b in zip(cuts, cuts[1:])]

    def label(self, text: str | None) -> tuple[str, float]:
        """The language with most letters in its spans, and their share."""
        words = list(filter(has_letter, WORD.findall((text or "").lower())))
        if not words:
            return UNKNOWN, 0.0
        path = self.best_path(self.scores(words))
        letters = np.bincount(path, weights=np.fromiter(map(len, words), np.int64, len(words)), minlength=len(self.languages))
        return self.languages[int(letters.argmax())], float(letters.max() / letters.sum())


def is_held_out(doc_id: Column, folds: int, fold: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds == fold


def train(labelled: DataFrame, sample_docs: int = 2_000) -> LanguageModel:
    """A model from ``labelled`` (``doc_id, text, lang``).

    At most about ``sample_docs`` texts of each language are used, picked by a
    hash, so that a rare language is learned as well as a frequent one.
    Counts go to the driver as one row per language and n-gram slot.  Rows
    without text or language are left out; without any row left, every text is
    labelled ``und``.
    """
    usable = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("n_texts"))
    draw = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**40 - 1)) / F.lit(float(2**40))
    usable = usable.join(F.broadcast(sizes), "lang").filter(draw * F.col("n_texts") < sample_docs)

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                seen = Counter(word for text in texts for word in WORD.findall(text.lower()))
                if not seen:
                    continue
                words, times = list(seen), np.fromiter(seen.values(), np.int64, len(seen))
                slots, places = ngrams(words)
                counted = np.bincount(slots, times[places], NGRAM_SLOTS).astype(np.int64)
                by_script = np.bincount(scripts_of(words), times, len(SCRIPT_NAMES)).astype(np.int64)
                scripts = {name: n for name, n in zip(SCRIPT_NAMES, by_script) if n}
                used = np.flatnonzero(counted)
                yield pd.DataFrame({"lang": lang, "item": [*map(str, used), *scripts], "n": [*counted[used], *scripts.values()]})

    rows = usable.select("lang", "text").mapInPandas(count, "lang string, item string, n long").groupBy("lang", "item").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(rows["lang"])) or [UNKNOWN]
    counts, scripts = np.zeros((NGRAM_SLOTS, len(languages))), {}
    for lang, item, n in zip(rows["lang"], rows["item"], rows["n"]):
        if item.isdigit():
            counts[int(item), languages.index(lang)] = n
        else:
            scripts.setdefault(item, {})[lang] = n
    # a language uses a script if a hundredth of its own words are written in it
    words = Counter()
    for by in scripts.values():
        words.update(by)
    return LanguageModel(languages, counts, {s: [x for x, n in by.items() if n * 100 >= words[x]] for s, by in scripts.items()})


def labelled(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``language``: (lang_pred, score) of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    label = F.udf(lambda text: shared.value.label(text), "lang_pred string, score double", useArrow=False)
    # declared nondeterministic, or a filter on the result would label every text a second time
    label = label.asNondeterministic()
    return docs.withColumn("language", label("text"))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the share of letters in spans of the predicted language.  A
    null text or one without letters gets ``und`` and 0.
    """
    return labelled(docs.select("doc_id", "text"), model).select("doc_id", "language.*")


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, start, end, lang``: one row per span, in characters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    spans = F.udf(lambda text: shared.value.spans(text or ""), "array<struct<start:int,end:int,lang:string>>", useArrow=False)
    return docs.select("doc_id", F.explode(spans("text")).alias("s")).select("doc_id", "s.*")
