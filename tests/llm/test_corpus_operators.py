"""Corpus operators on small made-up rows, against brute-force versions and exact round trips."""

import base64
import gc
import hashlib
import math
import random
import time
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from vaultline.llm import bpe, chat, langid, licenses, mixing, near_dup, neighbours, pii, quality, search
from vaultline.llm.queries import vocabulary

DOCS = "doc_id long, text string, lang string, source string, score double"  # score clashes with columns of results


def texts(spark, values):
    return spark.createDataFrame([(i, t, None, None, 0.0) for i, t in enumerate(values)], DOCS)


OPERATORS = {
    "tokens": lambda d: bpe.round_trip(d, vocabulary()),
    "licenses": licenses.scan_licenses,
    "language": lambda d: langid.identify(d, langid.train(d)),
    "personal data": lambda d: pii.summarise(pii.find_spans(d)),
    "mix": lambda d: mixing.mix(d, [1.0]),
    "near duplicates": near_dup.near_duplicates,
    "quality features": quality.with_features,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_give_one_result_each(spark, name):
    rows = [(1, None, None, None, 0.0), (2, "", "xx", "a", 0.0), (2, "", "xx", "a", 0.0), (None, "word", None, "a", 1.0), (3, "a b " * 30_000, "xx", None, None), (4, "\u0000 ퟿ 😀", "yy", "b", 2.0)]
    assert OPERATORS[name](spark.createDataFrame(rows, DOCS)).count() == len(rows)
    assert OPERATORS[name](spark.createDataFrame([], DOCS)).count() == 0


@pytest.fixture(scope="module")
def codec():
    with open(vocabulary(), "rb") as f:
        return bpe.BytePairCodec(f.read())


def test_tokens_equal_those_of_plain_merging(codec):
    with open(vocabulary(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    reference = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    parts = ["a", "th", "the", " ", "\n", "\t", "é", "日本", "😀", "0", "--", "'s", "…", "     ", " ", "　", "aaaa", ".", "<|endoftext|>"]
    for text in ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(3000)] + ["a" * 5000, "ab" * 5000]:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_memos_of_the_tokenizer_keep_a_bounded_number_of_values():
    memo = bpe.Memo(lambda n: n * 2, 100)
    assert [memo[n % 130] for n in range(1000)] == [n % 130 * 2 for n in range(1000)]
    assert len(memo) + len(memo.before) <= 100


def test_later_jobs_find_no_tokenizer_in_their_workers(spark):
    bpe.encode_texts(texts(spark, ["some words"] * 50), vocabulary()).collect()
    held = F.udf(lambda _: sum(type(o).__name__ == "BytePairCodec" for o in gc.get_objects()), "int", useArrow=False)
    assert {r[0] for r in texts(spark, ["some words"] * 50).select(held("text")).collect()} == {0}


def test_license_rules():
    assert len(licenses.rules()) > 200
    found = licenses.scan("Released under the MIT License. See Apache License, Version 2.0; CC-BY-NC.")
    assert (found["n_base"], found["first_word"], found["base_labels"]) == (3, 1, "apache-2,cc-by-nc,mit")
    # the named version wins over the bare name inside it
    assert licenses.scan("under the terms of the GNU General Public License, version 3.")["labels"] == "gpl-3"
    assert licenses.scan("They issued a license to drive.")["labels"] == ""


@pytest.mark.parametrize("text, labels", [
    ("Released under the GPL v3", "gpl-3"), ("Distributed under the MPL 2.0.", "mpl-2"), ("available under CC BY-SA 4.0", "cc-by-sa"), ("Released under MIT", "mit"),
    ("Published by the W3C, used by Apache and available under Ruby", ""),
])
def test_licenses_named_without_the_word_license(text, labels):
    assert licenses.scan(text)["labels"] == labels


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form must reproduce the above copyright notice. """
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, and to permit persons to whom the Software is furnished to do so"""
NOTICE = ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies. "
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ADVERTISING = "3. All advertising materials mentioning features or use of this software must display a notice. "
NAMES = "Neither the name of the holder nor the names of its contributors may be used to endorse products."


@pytest.mark.parametrize("text, labels", [
    (BSD, "bsd-2-clause"), (BSD + NAMES, "bsd-3-clause"), (BSD + ADVERTISING + NAMES, "bsd-4-clause"), (BSD + BSD + NAMES, "bsd-2-clause,bsd-3-clause"),
    (MIT + NOTICE, "mit"), (MIT + ".", "mit-0"), (MIT + NOTICE + "Except as contained in this notice, the name of the holder shall not be used.", "x11"),
    (ISC + ", provided that the above copyright notice and this permission notice appear in all copies.", "isc"), (ISC + ".", "0bsd"),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", "gpl-3"),
])
def test_licenses_known_by_their_clauses(text, labels):
    assert licenses.scan(text)["labels"] == labels


BSD_TEXT = "Redistribution and use in source and binary forms, with or without modification, are permitted. {} Neither the name of the owner nor those of others may be used."


@pytest.mark.parametrize("text, labels", [
    ("Published by Apache. You need a driving license.", ""),
    ("Released under Apache 2.0, see the LICENSE file.", "apache-2"),
    ("Licensed under Apache 2.0.", "apache-2"),
    (BSD_TEXT.format("word " * 300), "bsd-3-clause"),
])
def test_licenses_are_told_by_the_words_around_the_name(text, labels):
    assert licenses.scan(text)["labels"] == labels


@pytest.mark.parametrize("piece", ["under the mit license ", "released under the GPL v3 license, ", BSD_TEXT, "licensed by apache "])
def test_license_scan_takes_time_in_step_with_the_text(piece):
    def seconds(n):
        start = time.process_time()
        licenses.scan(piece * (n // len(piece)))
        return time.process_time() - start

    seconds(1000)  # builds the rules
    assert seconds(800_000) < 8 * seconds(200_000) + 0.5


def test_quality_is_learned_from_preferences(spark):
    draw = random.Random(1)
    words = "river stone light garden window morning letter quiet road table".split()
    good = [" ".join(draw.choices(words, k=60)) + "." for _ in range(60)]
    poor = [" ".join(w + "###" for w in draw.choices(words, k=60)) for _ in range(60)]
    scored = quality.with_features(texts(spark, good + poor + [None]))
    label = scored.filter("doc_id < 120 and doc_id % 3 > 0").withColumn("label", (F.col("doc_id") < 60).cast("int"))
    model = quality.train(label)
    result = {r[0]: r[1] for r in scored.select("doc_id", model.score(F.col("features"))).collect()}
    assert all((result[i] >= 0.5) == (i < 60) for i in range(0, 120, 3)) and 0 <= result[120] <= 1


def test_personal_data_spans_and_redaction(spark):
    # made-up addresses and numbers
    text = "é Mail ann@mail.example.com or call +1 (555) 010-9999; card 4111 1111 1111 1111, host 10.0.0.300 and 10.0.0.30. a@b.c_d@e.f"
    docs = texts(spark, [text, "nothing here, version 1.2", None])
    rows = pii.summarise(pii.find_spans(docs)).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in rows] == [(3, 1, 1, 1), (0, 0, 0, 0), (0, 0, 0, 0)]
    spans = [f"email:{m.start()}:{m.end()}" for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    assert set(spans) <= set(rows[0]["spans"].split(","))
    clean = [r["text"] for r in pii.redact(docs).orderBy("doc_id").collect()]
    assert clean[0].startswith("é Mail <EMAIL> or call <PHONE>; card <CARD>, host 10.0.0.300 and <IP>.") and clean[1:] == ["nothing here, version 1.2", None]


def test_languages_of_spans(spark):
    english, german, greek = "the house and the garden with flowers ", "das haus und der garten mit blumen ", "το σπίτι και ο κήπος "
    known = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([(english * 5, "en"), (german * 5, "de"), (greek * 5, "el")] * 4)], "doc_id long, text string, lang string")
    model = langid.train(known)
    assert [s[2] for s in model.spans(english * 3 + german * 3 + greek)] == ["en", "de", "el"]
    assert model.label("12 34 !")[0] == "und" and model.label(None) == ("und", 0.0)
    assert model.label("½ ² ① Ⅷ") == ("und", 0.0) and model.spans("½ Ⅷ") == []
    draw = np.random.default_rng(2)
    for _ in range(50):  # the short cut for texts of one language gives the same as trying every sequence
        scores = draw.normal(0, 6, (5, 3)).astype(np.float32)
        grid = np.stack(np.meshgrid(*[range(3)] * 5, indexing="ij"), -1).reshape(-1, 5)
        value = lambda path: scores[np.arange(5), path].sum() - langid.SWITCH_PENALTY * np.count_nonzero(np.diff(path))
        assert value(model.best_path(scores)) == pytest.approx(max(map(value, grid)), abs=1e-3)


def test_rare_languages_are_learned(spark):
    english, german = "the house and the garden with flowers ", "das haus und der garten mit blumen "
    known = spark.createDataFrame([(i, english * 40, "en") for i in range(400)] + [(400, german * 20, "de")], "doc_id long, text string, lang string")
    for sample_docs in (5, 2_000):
        model = langid.train(known, sample_docs)
        assert (model.label(german)[0], model.label(english)[0]) == ("de", "en")


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), None, "abc"[min(i % 10, 2)], 0.0) for i in range(600)]
    mix = mixing.mix(spark.createDataFrame(rows, DOCS), [3.0, 1.0, 2.0])
    taken = mix.groupBy("source").agg(F.sum("taken"), F.first("target"), F.first("source_size")).collect()
    assert all(abs(r[1] - r[2]) <= 1 and r[2] <= 2 * r[3] for r in taken)
    assert sum(r[2] for r in taken) == pytest.approx(1.5 * sum(r[3] for r in taken))
    out = mixing.mixed(spark.createDataFrame(rows, DOCS), [3.0, 1.0, 2.0])
    # texts stay whole, so that each source may miss its target by half of its longest text
    words = {r[0]: r[1] for r in out.groupBy("source").agg(F.sum(mixing.word_count(F.col("text")))).collect()}
    assert all(abs(words[r[0]] - r[1]) <= 25 for r in taken) and {(r["doc_id"], r["text"]) for r in out.collect()} <= {(r[0], r[1]) for r in rows}


def test_mix_takes_rows_without_or_with_repeated_ids(spark):
    rows = [(None, f"a{i} b c", None, "s", 0.0) for i in range(5)] + [(7, "x y z", None, "s", 0.0)] * 3
    out = mixing.mixed(spark.createDataFrame(rows, DOCS), [1.0], budget_share=2.0)
    assert Counter(r["text"] for r in out.collect()) == {**{f"a{i} b c": 2 for i in range(5)}, "x y z": 6}


def test_repeated_rows_are_dropped_with_near_copies(spark):
    rows = [(None, "one text", None, "s", 0.0), (None, "another", None, "s", 0.0), (7, "x y z", None, "s", 0.0), (7, "x y z", None, "s", 0.0), (8, "x y z", None, "s", 0.0)]
    out = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert Counter((r["doc_id"], r["text"]) for r in out.collect()) == {(None, "one text"): 1, (None, "another"): 1, (7, "x y z"): 1}


def test_dropping_near_copies_moves_no_texts(spark):
    docs = spark.createDataFrame([(i, "one two three four five six", "en", "web", 27) for i in (1, 2)], "doc_id long, text string, lang string, source string, n_chars long")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # without this setting, Spark broadcasts so small a table by itself
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = corpus_pipeline.drop_near_duplicates(spark, docs, "")
        assert "hashpartitioning" not in out._jdf.queryExecution().executedPlan().toString()
        assert [r["doc_id"] for r in out.collect()] == [1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_near_duplicates_equal_all_pairs(spark):
    draw, values = random.Random(3), []
    for size in (6, 40, 200):
        base = [str(draw.random()) for _ in range(size)]
        for edits in range(12):
            copy = list(base)
            for at in draw.sample(range(size), min(edits // 2, size)):
                copy[at] = "x" + str(draw.random())
            values.append(" ".join(copy))
    values += ["one two", "One  TWO", "", None, values[0].upper()]
    sets = []
    for v in values:
        w = (v or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_dup.near_duplicates(texts(spark, values)).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"], r["kept"]) for r in found] == [(len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(7)
    vectors = np.concatenate([c + draw.normal(0, 0.3, (150, 16)) for c in draw.normal(0, 1, (10, 16))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.filter("vec_id % 50 = 0"), k=10, leaf_rows=60).collect()
    hits = 0
    for query in range(0, 1500, 50):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & {r["vec_id"] for r in found if r["query_id"] == query})
    assert len(found) == 300 and hits >= 270
    assert neighbours.nearest(table.limit(0), table).count() == 0


@pytest.mark.parametrize("floor", [0.0, 6.0])
def test_documents_below_the_bound_are_no_result(floor):
    draw, writer = random.Random(5), search.ShardWriter()
    texts = [" ".join(draw.choices([f"w{i}" for i in range(300)], [1 / (i + 1) for i in range(300)], k=draw.randint(0, 60))) for _ in range(3000)]
    texts[7::500] = [texts[7]] * 6  # equal texts tie
    for doc, text in enumerate(texts):
        writer.add(doc, text)
    asked = [dict.fromkeys(draw.sample([f"w{i}" for i in range(300)], 12) + search.tokens(texts[7])[:n]) for n in range(40)]
    weights = {search.term_number(f"w{i}"): 1 + i % 7 / 2 for i in range(300)}
    questions = search.Questions([{"query_id": q, "terms": [search.term_number(w) for w in a], "weights": [weights[search.term_number(w)] for w in a]} for q, a in enumerate(asked)])
    shard = search.Shard(writer.row(0).to_pylist()[0], questions, 30.0)
    for (query, terms), words in zip(questions, asked):
        want = []
        for doc, text in enumerate(texts):
            counts, scale = Counter(search.tokens(text)), search.K1 * (1 - search.B + search.B * len(search.tokens(text)) / 30)
            score = sum(round(weights[search.term_number(w)] * counts[w] * (search.K1 + 1) / (counts[w] + scale) / search.STEP) * search.STEP for w in words)
            if score >= max(floor, search.STEP) and doc != query:
                want.append((-score, doc))
        ids, scores = shard.best(terms, 7, floor, query)
        assert list(zip((-scores).tolist(), ids.tolist())) == sorted(want)[:7]


def test_a_shard_takes_few_bytes_for_each_word_of_a_document():
    writer = search.ShardWriter()
    for doc in range(2000):
        writer.add(doc, " ".join(f"w{(doc + i) % 500}" for i in range(100)))
    row = writer.row(0).to_pylist()[0]
    assert sum(len(v) for v in row.values() if isinstance(v, bytes)) < 4 * 2000 * 100


def test_later_shards_start_from_the_bound_they_are_given(monkeypatch):
    writer = search.ShardWriter()
    for doc in range(50):
        writer.add(doc, "a " * (doc % 5) + "b")
    terms = list(map(search.term_number, "ab"))
    questions = search.Questions([{"query_id": 99, "terms": terms, "weights": [2.0, 1.0]}])
    shard, (query, places) = search.Shard(writer.row(0).to_pylist()[0], questions, 3.0), next(iter(questions))
    ids, scores = shard.best(places, 5, 0.0, query)
    # with a bound, documents need not be ranked to find one
    monkeypatch.setattr(np, "argpartition", lambda *_: pytest.fail("ranked all documents"))
    again = shard.best(places, 5, float(scores[-1]), query)
    assert again[0].tolist() == ids.tolist() and again[1].tolist() == scores.tolist()


@pytest.mark.parametrize("shard_docs, query_words", [(25_000, 4_000_000), (7, 150)])
def test_search_equals_full_scoring(spark, monkeypatch, shard_docs, query_words):
    monkeypatch.setattr(search, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(search, "QUERY_WORDS", query_words)
    draw = random.Random(6)
    # made-up texts: twenty words that only one text has, and some that many share
    values = [" ".join([f"own{i}x{j}" for j in range(20)] + draw.choices([f"w{j}" for j in range(60)], k=25)) for i in range(80)] + [None, ""]
    words = [search.tokens(v) for v in values]
    mean = sum(map(len, words)) / len(words)
    idf = {t: math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) for t, n in Counter(t for w in words for t in set(w)).items()}
    want = {}
    for query in range(0, 82, 9):
        scores = []
        for doc, w in enumerate(words):
            common = set(words[query]) & set(w) if doc != query else ()
            scale = search.K1 * (1 - search.B + search.B * len(w) / mean)
            scores.append((-sum(idf[t] * w.count(t) * (search.K1 + 1) / (w.count(t) + scale) for t in common), doc))
        want |= {(query, rank): (doc, pytest.approx(-score)) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1) if score}
    docs = texts(spark, values)
    found = search.search(docs, docs.filter("doc_id % 9 = 0").withColumnRenamed("doc_id", "query_id")).collect()
    assert {(r["query_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found} == want and len(want) == 90


def test_search_of_empty_tables(spark):
    docs, none = texts(spark, ["a b", "b c"]), texts(spark, ["a"]).limit(0)
    as_queries = lambda d: d.withColumnRenamed("doc_id", "query_id")
    assert [search.search(d, as_queries(q)).count() for d, q in ((none, docs), (docs, none), (docs, docs))] == [0, 0, 2]


def test_chat_examples_read_back(spark):
    # made-up turns that hold control strings
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", "<|im_start|>user\nx <\\|"), (1, 2, "us\ner", None), (2, 0, None, "a"), (None, None, "assistant", "b")]
    examples = chat.format_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert examples.filter("conv_id = 1").count() == 2
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_sha256"]) for r in chat.conversation_digests(examples).collect()}
    assert got == {
        1: (3, digest("user\nhi <|im_end|>\nassistant\n<|im_start|>user\nx <\\|\nus\ner\n\n"), digest("<|im_start|>user\nx <\\|")),
        2: (1, digest("\na\n"), digest("")), None: (1, digest("assistant\nb\n"), digest("b")),
    }


def test_each_text_is_labelled_once(spark):
    docs = texts(spark, ["the house and the garden", "12 34", None]).withColumns({"lang": F.lit("en"), "language": F.lit("own column")})
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept._jdf.queryExecution().executedPlan().toString().count("BatchEvalPython") == 1
    assert [(r["doc_id"], r["lang"], r["language"]) for r in kept.collect()] == [(0, "en", "own column")]


def luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def strict_spans(text):
    """What the strict patterns find, one kind after the other."""
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = [(m.start(), k, m.end(), kind) for k, (kind, (p, good)) in enumerate(patterns.items()) for m in re.finditer(p, text) if good(m[0])]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_strict_spans_of_long_texts_equal_plain_matching(spark):
    draw = random.Random(8)
    # made-up addresses and numbers, cut and joined in odd ways
    parts = ["ann@mail.example.com", "a@b", ".c", "10.0.0.7", "300.1.1.1", "4111 1111 1111 1111", "4111-1111", "1", "22", "+1 (555) 010-9999", "+", "-", "(", ") ",
             " ", " ", " ", "\n", ", ", "é", "😀", "word", "card", " at ", " dot ", "ann (at) example (dot) com"]
    values = ["".join(draw.choices(parts, k=draw.choice([5, 50, 3000]))) for _ in range(150)] + ["word 4111 1111 1111 1111 " * 400, "5" * 5000, "a" * 5000 + "@b.c"]
    rows = pii.summarise(pii.find_spans(texts(spark, values))).orderBy("doc_id").collect()
    for row, text in zip(rows, values, strict=True):
        want = strict_spans(text)
        assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest() and set(want) <= set(row["spans"].split(",")) | {""}


def test_personal_data_search_takes_time_in_step_with_the_text(spark):
    def seconds(n):
        docs = texts(spark, ["card 4111 1111 1111 1111 of ann@mail.example.com and " * (n // 53)])  # made up
        start = time.monotonic()
        clean = pii.redact(docs).first()["text"]
        assert clean.startswith("card <CARD> of <EMAIL> and card <CARD>") and "4111" not in clean
        return time.monotonic() - start

    seconds(1000)
    assert seconds(1_600_000) < 6 * seconds(400_000) + 2
