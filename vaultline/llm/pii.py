"""Personal data found by weak supervision.

Strict patterns (``BASE``) find e-mail addresses, IP addresses, payment cards
and phone numbers; these spans are always kept.  Looser patterns (``LOOSE``)
find further candidates.  On every span, labelers vote for or against: its
shape, a gazetteer of words that announce such data, words that speak against
it, and its surroundings.  Expectation-maximisation over the counts of vote
patterns estimates how reliable each labeler is and how likely each pattern is
personal data; a logistic regression on these likelihoods is the final
classifier, which decides about the candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Possessive forms and the look-behinds keep matching linear; they find the same spans as the plain patterns.
#: The card pattern asks for 12 digits at once, since shorter numbers are no cards.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,63}+ ?(?:\(dot\)|\[dot\]| dot ) ?[a-z]{2,6}(?![a-z])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[.-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9A-Za-z])",
}
ANNOUNCING = {
    "email": "e-?mail|contact|write to|correo|courriel|adresse", "ip": r"\bip\b|host|server|address|login",
    "card": "card|visa|master|credit|karte|tarjeta|carte", "phone": "phone|tel|call|fax|mobile|cell|whatsapp|handy|llam",
}
CONTRARY = r"version|isbn|issn|order|invoice|serial|section|page|chapter|ticket|token|hash|\bid\b|\bno\b|[$€£#=]\s*$"
LABELERS = ("shape", "announced", "contrary", "surroundings", "length")
#: Characters before a span in which words about it are looked for.
CONTEXT = 30
#: Where no pattern matches across: after a character that none of them has, and at a space beside
#: a letter, unless "at" or "dot" stands there.
BREAK = (r"(?i:(?<=[^a-z0-9._%+@ ()\[\]/-])"
         r"|(?:(?<=[a-z] )(?=[a-z0-9])|(?<=[0-9] )(?=[a-z]))(?<! at )(?<! dot )(?!at |dot ))")
#: A text is searched in pieces of 2,000 characters, each going on to the next break, so that
#: the time that a text takes grows in step with its length.
PIECE = rf"(?s).{{2000,}}?(?:{BREAK}|\z)|(?s).+"


def located(text: Column, pattern: str) -> Column:
    """Matches of a pattern as an array of (start, end, match); code points, end exclusive."""
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["match"].alias("match"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pieces = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def passes(kind: str, match: Column) -> Column:
    """What a strict match must fulfil besides its pattern."""
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits(match)).between(12, 19) & luhn(digits(match))
    if kind == "phone":
        return F.length(digits(match)).between(9, 15)
    return F.lit(True)


def votes(kind: str, base: bool, text: Column, span: Column) -> Column:
    """Votes of ``LABELERS`` on one span: 1 for, -1 against, 0 no opinion."""
    before = F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT))))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    n = F.length(digits(span["match"]))
    usual = {"email": F.length(span["match"]) <= 60, "ip": n >= 5, "card": luhn(digits(span["match"])), "phone": n.between(9, 13)}[kind]
    return F.array(
        F.lit(1 if base else 0),
        F.when(before.rlike(ANNOUNCING[kind]), 1).otherwise(0),
        F.when(before.rlike(CONTRARY), -1).otherwise(0),
        F.when(before.rlike(r"[\p{L}0-9_/=]$") | after.rlike(r"[\p{L}0-9_/=]"), -1).otherwise(1),
        F.when(usual, 1).otherwise(-1),
    )


def candidates(text: Column, skip: Column) -> Column:
    """All spans of a piece of text with their votes: an array of (start, kind, end, base, votes), sorted.

    ``kind`` is the place in ``KINDS``.  Loose candidates that overlap a strict
    span are left out.  The first ``skip`` characters only tell what stands
    before a span; places are counted after them.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int,base:boolean,votes:array<int>>>")

    def found(kind: str, base: bool) -> Column:
        spans = F.filter(located(text, (BASE if base else LOOSE)[kind]), lambda s: s["start"] >= skip)
        spans = F.filter(spans, lambda s: passes(kind, s["match"])) if base else spans
        rows = F.transform(spans, lambda s: F.struct(
            (s["start"] - skip).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (s["end"] - skip).alias("end"), F.lit(base).alias("base"),
            votes(kind, base, text, s).alias("votes")))
        needs = F.contains(text, F.lit("@")) if kind == "email" and base else F.lower(text).contains("dot") if kind == "email" else text.rlike("[0-9]")
        return F.when(needs, rows).otherwise(none)

    strict = F.concat(*[found(kind, True) for kind in BASE])
    loose = F.concat(*[found(kind, False) for kind in LOOSE])
    merged = named(F.struct(strict.alias("strict"), loose.alias("loose")), lambda b: F.array_sort(F.concat(b["strict"], F.filter(
        b["loose"], lambda x: ~F.exists(b["strict"], lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))))))
    return F.when(text.rlike("[0-9@]|(?i:dot)"), merged).otherwise(none)


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))


def search_pieces(text: Column) -> Column:
    """The candidates in each piece of a text: an array of (length, spans), counted from the piece's start."""
    def search(bodies: Column) -> Column:
        tails = F.transform(bodies, lambda body: F.substring(body, -CONTEXT, CONTEXT))
        before = F.slice(F.concat(F.array(F.lit("")), tails), F.lit(1), F.size(bodies))
        return F.zip_with(before, bodies, lambda lead, body: F.struct(
            F.length(body).alias("length"), named(F.concat(lead, body), lambda piece: candidates(piece, F.length(lead))).alias("spans")))

    return named(pieces(F.coalesce(text, F.lit(""))), search)


def joined(found: Column) -> Column:
    """The spans of all pieces in one array, counted from the text's start."""
    none = F.array().cast("array<array<struct<start:int,kind:int,end:int,base:boolean,votes:array<int>>>>")

    def add(state: Column, piece: Column) -> Column:
        moved = F.transform(piece["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), s["kind"].alias("kind"), (s["end"] + state["at"]).alias("end"), s["base"].alias("base"), s["votes"].alias("votes")))
        return F.struct((state["at"] + piece["length"]).alias("at"), F.array_append(state["spans"], moved).alias("spans"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: F.flatten(s["spans"]))


def estimate(patterns: Sequence[tuple[tuple[int, ...], int]], rounds: int = 50) -> list[float]:
    """Expectation-maximisation over (votes, count) rows: how likely each vote pattern is personal data.

    Both classes have a share and, for each labeler, chances of its three
    possible votes; the start is the majority vote.
    """
    belief = [1 / (1 + math.exp(-sum(v))) for v, _ in patterns]
    for _ in range(rounds):
        sides = []
        for side in ([*belief], [1 - b for b in belief]):
            mass = sum(b * n for b, (_, n) in zip(side, patterns))
            chance = [{vote: (1 + sum(b * n for b, (v, n) in zip(side, patterns) if v[i] == vote)) / (3 + mass) for vote in (-1, 0, 1)} for i in range(len(LABELERS))]
            sides.append((mass + 1, chance))
        odds = [[math.log(share) + sum(math.log(c[x]) for c, x in zip(chance, v)) for share, chance in sides] for v, _ in patterns]
        belief = [1 / (1 + math.exp(min(max(no - yes, -500), 500))) for yes, no in odds]
    return belief


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of ``inputs``; a span with a positive sum is personal data."""
    weights: tuple[float, ...]
    intercept: float

    def accepts(self, span: Column) -> Column:
        inputs = span_inputs(span["votes"], span["kind"])
        return span["base"] | (reduce(lambda a, b: a + b, [x * w for x, w in zip(inputs, self.weights)]) + self.intercept > 0)


def span_inputs(votes_: Column, kind: Column) -> list[Column]:
    return [votes_[i].cast("double") for i in range(len(LABELERS))] + [(kind == k).cast("double") for k in range(len(KINDS))]


def train(found: DataFrame) -> SpanClassifier:
    """The classifier from ``found`` (``spans``, as ``candidates`` gives them).

    Only counts of vote patterns reach the driver, at most 3 to the power of
    the labelers for each kind.  Where all patterns look alike, only strict
    spans are personal data.
    """
    counted = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count().orderBy("kind", "votes").collect()
    only_base = SpanClassifier((0.0,) * (len(LABELERS) + len(KINDS)), -1.0)
    if not counted:
        return only_base
    belief = estimate([(tuple(r["votes"]), r["count"]) for r in counted])
    soft = [(r["kind"], list(r["votes"]), float(label), r["count"] * (b if label else 1 - b)) for r, b in zip(counted, belief) for label in (0, 1)]
    if min(sum(x[3] for x in soft if x[2] == label) for label in (0.0, 1.0)) < 1:
        return only_base
    rows = found.sparkSession.createDataFrame(soft, "kind int, votes array<int>, label double, weight double").coalesce(1)
    rows = rows.select(array_to_vector(F.array(*span_inputs(F.col("votes"), F.col("kind")))).alias("features"), "label", "weight")
    fit = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(rows)
    return SpanClassifier(tuple(map(float, fit.coefficients)), float(fit.intercept))


def find_spans(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (``doc_id, text``): ``doc_id, spans``.

    ``spans`` is an array of (start, kind, end, base), by start and kind; null
    and empty texts have none.
    """
    found = stored(docs.select("doc_id", joined(search_pieces(F.col("text"))).alias("spans")))
    classifier = train(found)
    return found.select("doc_id", F.transform(F.filter("spans", classifier.accepts), lambda s: F.struct(
        *[s[part].alias(part) for part in ("start", "kind", "end", "base")])).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def summarise(found: DataFrame) -> DataFrame:
    """Counts of strict spans by kind, a digest of them and the list of all spans: one row for each of ``found``."""
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, as ``<EMAIL>``.

    Other texts stay as they are, null ones too; repeated rows count each.
    """
    found = stored(docs.select(F.struct("*").alias("doc"), search_pieces(F.col("text")).alias("found")))
    classifier = train(found.select(F.flatten("found.spans").alias("spans")))
    names = F.array(*[F.lit(f"<{kind.upper()}>") for kind in KINDS])

    def clean(body: Column, piece: Column) -> Column:
        def replace(state: Column, s: Column) -> Column:
            inside = s["start"] < state["at"]  # overlaps the span before it: only widens that
            gap = F.substring(body, state["at"] + 1, s["start"] - state["at"])
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(inside, state["out"]).otherwise(F.concat(state["out"], gap, names[s["kind"]])).alias("out"))

        return F.aggregate(F.filter(piece["spans"], classifier.accepts), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace,
                           lambda s: F.concat(s["out"], F.substring(body, s["at"] + 1, F.length(body))))

    text = F.col("doc.text")
    redacted = F.array_join(F.zip_with(pieces(text), F.col("found"), clean), "")
    text = F.when(F.exists("found", lambda piece: F.size(piece["spans"]) > 0), redacted).otherwise(text)
    return found.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
