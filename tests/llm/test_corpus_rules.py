"""Perplexity rules, conversation repair and importance resampling against brute-force versions, on made-up texts."""

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from vaultline.llm import perplexity, repair, resampling

DOCS = "doc_id long, text string, lang string, score double, n double"  # score and n clash with columns of results
ODD = ["", None, "a\x00 b", "one two three " * 4, "Größe 😀 ½ ² zu…", "x" * 70_000, "#a\n#a\n \n\nb\n#a", "the cat sat on the mat and the dog lay by the door of the house"]


def texts(spark, values):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, 0.5, 1.0) for i, t in enumerate(values)], DOCS)


def kneser_ney(values):
    """Log probability of each five-byte sequence, straight from the definition."""
    levels = [Counter(raw[i:i + 5] for raw in (b"\0\0\0\0" + (v or "").encode().lower() for v in values) for i in range(len(raw) - 4))]
    for _ in range(4):
        levels.append(Counter(gram[1:] for gram in levels[-1]))
    discounts = []
    for level in levels:
        n = [sum(c == i for c in level.values()) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if all(n) else None
        discounts.append([min(max(i - (i + 1) * y * n[i] / n[i - 1], 0), i) if y else 0.5 for i in (1, 2, 3)])
    contexts = []
    for level in levels:
        by = defaultdict(list)
        for gram, c in level.items():
            by[gram[:-1]].append(c)
        contexts.append(by)

    def p(gram, k=0):
        if not gram:
            return 1 / 256
        others, d = contexts[k][gram[:-1]], discounts[k]
        return (levels[k][gram] - d[min(levels[k][gram], 3) - 1] + sum(d[min(c, 3) - 1] for c in others) * p(gram[1:], k + 1)) / sum(others)

    return {int.from_bytes(gram, "big"): math.log(p(gram)) for gram in levels[0]}


def test_language_model_equals_its_definition(spark):
    draw = random.Random(3)
    values = [" ".join(draw.choices(["ab", "abc", "cab", "é", "b", "Dab"], k=draw.randint(0, 30))) for _ in range(60)] + [None]
    rows = perplexity.train(texts(spark, values)).collect()
    expected = kneser_ney(values)
    assert {r["key"] for r in rows} == set(expected)
    assert all(abs(r["log_p"] - expected[r["key"]]) < 1e-5 for r in rows)


def test_model_in_parts_gives_the_same_result(spark, monkeypatch):
    docs = texts(spark, ODD)
    model = perplexity.train(docs)
    whole = {r["doc_id"]: r["log_p"] for r in perplexity.with_log_probability(docs, model).collect()}
    monkeypatch.setattr(perplexity, "PART", 40)
    parts = {r["doc_id"]: r["log_p"] for r in perplexity.with_log_probability(docs, model).collect()}
    assert whole[0] == whole[1] == 0 and parts == pytest.approx(whole)


def test_repeated_words():
    draw = random.Random(5)
    for _ in range(300):
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 40))]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert perplexity.repeated_words(words) == len(covered)


def test_text_facts():
    assert perplexity.text_facts("#a\n#a\n \n\nb c\n#a\u00a0é") == (5, 10, 3, 1, 0)
    assert perplexity.text_facts("#a\n#a\n \n\nb c\n#a\u00a0é") == (5, 10, 3, 1, 0)


def test_noise_is_rejected_and_prose_kept(spark):
    draw = random.Random(7)
    prose = [" ".join(draw.choices(["river", "stone", "winter", "garden", "letter", "morning", "window"], k=40)) for _ in range(80)]
    noise = "".join(draw.choices("qxzjkvw0123456789+/ ", k=400))
    rows = perplexity.check_quality(texts(spark, [*prose, noise, noise, "too short", "again and again we say it " * 9, None])).orderBy("doc_id").collect()
    assert [r["base_failed"] for r in rows[80:]] == [False, False, True, True, True]
    assert sum(r["kept"] for r in rows[:80]) >= 76 and not any(r["kept"] for r in rows[80:])


def test_odd_rows_and_empty_tables(spark):
    docs = texts(spark, ODD * 2)
    assert perplexity.check_quality(docs).count() == resampling.resample(docs, docs).count() == 2 * len(ODD)
    assert perplexity.check_quality(docs.limit(0)).count() == resampling.resample(docs.limit(0), docs).count() == 0


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def buckets_of(text):
    words = words_of(text)
    return Counter(zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1))


@pytest.mark.parametrize("piece", [1, 7, 1_000_000])
def test_features(monkeypatch, piece):
    monkeypatch.setattr(resampling, "PIECE", piece)
    for text in [t for t in ODD if len(t or "") < 1000]:
        n_words, buckets = resampling.feature_buckets(text)
        assert n_words == len(words_of(text))
        assert Counter(buckets[i] | buckets[i + 1] << 8 for i in range(0, len(buckets), 2)) == buckets_of(text)


def test_resampling(spark):
    draw = random.Random(11)
    values = [*ODD, *(" ".join(draw.choices(["alpha", "beta", "gamma", "delta", "Ω"], k=draw.randint(10, 60))) for _ in range(120))]
    target = ["alpha beta gamma", "alpha beta", None]
    rows = {r["doc_id"]: r for r in resampling.resample(texts(spark, values), texts(spark, target), percent=10).collect()}
    ours, theirs = (sum(map(buckets_of, v), Counter()) for v in (values, target))
    s_all, t_all = sum(ours.values()) + 10_000, sum(theirs.values()) + 10_000
    expected = {}
    for i, text in enumerate(values):
        weight = sum(n * math.floor(1000 * math.log((theirs[b] + 1) * s_all / ((ours[b] + 1) * t_all))) for b, n in buckets_of(text).items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (sum(buckets_of(text).values()), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    assert {i: (r["n_features"], r["weight"], r["score"]) for i, r in rows.items()} == expected
    long = sorted((i for i, text in enumerate(values) if len(words_of(text)) >= 20), key=lambda i: (-expected[i][2], i))
    drawn = long[:10 * len(long) // 100]
    assert drawn and [i for i, r in sorted(rows.items(), key=lambda x: x[1]["rank"] or 0) if r["rank"]] == drawn
    assert sorted(r["rank"] for r in rows.values() if r["rank"]) == list(range(1, len(drawn) + 1))


def cheapest(roles, contents):
    """Tries edits in order of cost and initials until a whole conversation comes out right."""
    found = repair.faults(roles, contents)
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, i, out, rows = heapq.heappop(heap)
        if i == len(roles) and re.fullmatch("(s?(ua)+)?", out):
            return cost, audit, list(rows)
        if not re.fullmatch("s?(ua)*u?", out):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", i, out + role[0], (*rows, (0, role))))
        if i < len(roles):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, out, rows))
            if found[i] not in ("blank", "duplicate"):
                more = 3 * (found[i] == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, out + (roles[i][:1] or "?"), (*rows, (i + 1, roles[i]))))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 3, audit + "R", i + 1, out + role[0], (*rows, (i + 1, role))))


def test_repairs_are_the_cheapest_and_least():
    draw = random.Random(1)
    for _ in range(800):
        n = draw.randint(0, 5)
        roles = draw.choices(["user", "assistant", "user", "assistant", "system", "tool", ""], k=n)
        contents = draw.choices(["Hi.", "ok", "", " \n", "no!", "yes? ", "a."], k=n)
        assert repair.plan(roles, contents)[4:] == cheapest(roles, contents)


def test_repaired_conversation(spark):
    # made-up turns with a gap, a null row, a repeated row and a reply that breaks off
    rows = [(1, 0, "user", "Hello."), (1, 0, "user", "Hello."), (1, 3, "assistant", "Good day, how"), (1, None, None, None), (2, 5, "system", "Be brief."), (None, 1, "user", "Who?")]
    found = {r["conv_id"]: r for r in repair.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    one = found[1]
    assert [one[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 1, 1, 1, 2, 11, "DKDK"]
    assert [tuple(t) for t in one["repaired"]] == [("user", "Hello."), ("assistant", "Good day, how")]
    assert found[2]["audit"] == "D" and found[2]["repaired"] == [] and found[None]["audit"] == "KI"
    assert repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
