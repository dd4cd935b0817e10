"""Quality scores learned from preferences between documents (Bradley-Terry).

From labelled documents, pairs of a good and a poor one are drawn.  The chance
that the good one wins is the logistic function of the difference of both
scores; a score is linear in the text's features, so the weights follow from a
logistic regression on feature differences.  The score quantile at the share
of poor training documents becomes the threshold between both classes.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from operator import eq

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.storage import stored

WORD = re.compile(r"\w+")
FEATURES = ("log_words", "letters", "capitals", "marks", "bars", "exclamations", "digits", "repeated_next", "distinct", "word_length", "short_words", "sentence_ends", "commas")


def features(text: str | None) -> list[float]:
    """Shares and averages over the whole text, each between about 0 and 1 (empty text: all 0)."""
    text = text or ""
    tokens = text.split()
    if not tokens:
        return [0.0] * len(FEATURES)
    n, size, words = len(tokens), len(text), WORD.findall(text)
    capitals = sum(map(str.isupper, tokens))
    marks = sum(map(text.count, "#$%&*{}<>~^=\\@"))
    w = max(len(words), 1)
    return [
        math.log1p(n) / 10, sum(map(len, words)) / size, capitals / n, min(marks / n, 3.0), min(text.count("|") / n, 1.0), min(text.count("!") / n, 2.0),
        sum(map(str.isdigit, words)) / w, sum(map(eq, tokens, tokens[1:])) / n, math.log1p(len(set(tokens))) / math.log1p(n),
        min(sum(map(len, words)) / w / 20, 2.0), sum(len(x) <= 3 for x in words) / w, min(text.count(".") / n, 1.0), min(text.count(",") / n, 1.0),
    ]


def with_features(docs: DataFrame) -> DataFrame:
    """``doc_id, features`` of every row of ``docs`` (``doc_id, text``), stored."""
    return stored(docs.select("doc_id", F.udf(features, "array<double>", useArrow=False)("text").alias("features")))


@dataclass(frozen=True)
class QualityModel:
    weights: tuple[float, ...]
    threshold: float
    spread: float

    def raw(self, values: Column) -> Column:
        return F.aggregate(F.zip_with(values, F.array(*map(F.lit, self.weights)), lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)

    def score(self, values: Column) -> Column:
        """0 to 1, with 0.5 at the threshold."""
        return 1 / (1 + F.exp(-(self.raw(values) - self.threshold) / self.spread))


def preference_pairs(labelled: DataFrame, rounds: int, seed: int) -> DataFrame:
    """Feature differences of pairs of a good and a poor document: ``difference, label``.

    In each round every document gets one of as many slots as the larger class
    has rows, and those that meet in a slot are compared, about as many pairs
    as the smaller class has rows.
    """
    slots = max([r["count"] for r in labelled.groupBy("label").count().collect()], default=1)
    drawn = labelled.select("doc_id", "label", "features", F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round")).withColumn(
        "slot", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "round"), F.lit(slots)))
    good = drawn.filter("label = 1").select("round", "slot", F.col("features").alias("good"), (F.xxhash64("doc_id", "round") % 2 == 0).alias("turned"))
    poor = drawn.filter("label = 0").select("round", "slot", F.col("features").alias("poor"))
    # the regression needs both outcomes, so every other pair is turned round
    sign = F.when(F.col("turned"), -1.0).otherwise(1.0)
    return good.join(poor, ["round", "slot"]).select(
        array_to_vector(F.zip_with("good", "poor", lambda a, b: (a - b) * sign)).alias("difference"), F.when(F.col("turned"), 0.0).otherwise(1.0).alias("label"))


def train(labelled: DataFrame, rounds: int = 8, seed: int = 11) -> QualityModel:
    """A model from ``labelled`` (``doc_id, features, label``: 1 good, 0 poor).

    Other labels and null ones are left out.  Without both classes nothing can
    be compared: every document then scores 0.5.
    """
    rows = labelled.filter("label in (0, 1)")
    pairs = stored(preference_pairs(rows, rounds, seed))
    if pairs.select("label").distinct().count() < 2:
        return QualityModel((0.0,) * len(FEATURES), 0.0, 1.0)
    fit = LogisticRegression(featuresCol="difference", labelCol="label", fitIntercept=False, regParam=1e-4, maxIter=60).fit(pairs)
    model = QualityModel(tuple(map(float, fit.coefficients)), 0.0, 1.0)
    scores = rows.select("label", model.raw(F.col("features")).alias("raw"))
    poor = scores.agg(F.avg(1 - F.col("label"))).first()[0]
    low, threshold, high = scores.agg(F.percentile_approx("raw", [0.1, float(poor), 0.9], 10_000)).first()[0]
    # halfway to the next score, so that the document at the quantile itself stays below
    above = scores.filter(F.col("raw") > threshold).agg(F.min("raw")).first()[0]
    return QualityModel(model.weights, threshold if above is None else (threshold + above) / 2, max((high - low) / 8, 1e-6))
