"""The text jobs against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slotwise.llm import bpe, compression_quality, exact_copies, language_model, licenses, main_text, mixing, near_texts, near_vectors, packing, token_files
from slotwise.session import new_work_folder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, key string, copy int, mix string"


def texts() -> list[str | None]:
    """Invented prose with copies, near copies, odd characters and a long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ka", "ro", "mi", "te", "su", "ÉL", "x9"]) for _ in range(rng.randint(1, 4)))
    out: list[str | None] = [None, "", "  \n", "one two", "One Two", "x" * 3000, "don't <|endoftext|> İx ΑΣ\x1fb"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(4, 80))]
        out.append(" ".join(base))
        for edits in (0, 1, 3, 8):
            near = list(base)
            for _ in range(edits):
                near[rng.randrange(len(near))] = word()
            out.append(" ".join(near))
    return [*out, " ".join(word() for _ in range(20_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["a", "b", None][i % 3 if i % 5 else 0], "k", i, None) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def components(ids, linked) -> dict:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_tokens_equal_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    rows = docs.select("doc_id", "text").join(bpe.encode_texts(docs, VOCABULARY, decoded=True), "doc_id").collect()
    assert len(rows) == len(texts())
    for r in rows:
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_each_word_is_encoded_once_whatever_stands_beside_it(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bpe, "BYTES_AT_ONCE", 400)
    rng = random.Random(5)
    # Made up for the test, with control characters and added tokens among the words.
    parts = [" ", " ", "\n", "\x1c", "\0", "\0\0", "\xa0", "'s", ".,", "<|endoftext|>", "<|ENDOFTEXT|>", "Word", "\u00e9", "e\u0301", "\u03a3", "\u4e2d", "\U0001f600", "\U00010400", "12"]
    made_up = ["", None, " ", *("".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(500))]
    encoder, library, merged = token_files.LibraryEncoder(VOCABULARY), Tokenizer.from_file(VOCABULARY), []
    merge = encoder.merge
    monkeypatch.setattr(encoder._words, "merge", lambda word: merged.append(word) or merge(word))
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(pa.array(made_up))]
    assert found == [library.encode(text or "", add_special_tokens=False).ids for text in made_up]
    merged.clear()
    list(encoder.encode_all(pa.array(["Apple pear", "(apple) PEAR, apple's", "pear; Apple\xa0pear"])))
    assert merged.count("apple") == merged.count("pear") == 1


def test_token_files_round_trip(spark, docs):
    path = new_work_folder(spark, "tokens")
    token_files.write_token_files(docs, path, VOCABULARY)
    expected = {r["doc_id"]: bytes(r["ids"]) + b"\1\0\0\0" for r in bpe.encode_texts(docs, VOCABULARY).collect()}
    start = 0
    for r in token_files.read_token_files(spark, path).orderBy("key").collect():
        assert (r["start"], bytes(r["ids"])) == (start, expected[r["key"]])
        start += r["n_tokens"]
    assert token_files.read_document(spark, path, 3) == np.frombuffer(expected[3], "<u4").tolist()


def test_packing_keeps_every_value():
    rng = np.random.default_rng(1)
    for values in ([], [7], [7] * 700, rng.integers(0, 2**32, 2000), np.where(rng.random(5000) < 0.05, 2**32 - 1, rng.integers(0, 9, 5000))):
        values = np.array(values, "<u4")
        data = packing.pack(values)
        assert packing.unpack(data).tolist() == values.tolist()
        assert packing.unpack(data, 510, 1030).tolist() == values[510:1030].tolist()


@pytest.mark.parametrize("heavy_rows", [1, 500])
def test_exact_copies(docs, heavy_rows):
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts()):
        groups.setdefault(bpe_lower(t), []).append(i)
    marked = exact_copies.mark_copies(docs, marks="found", heavy_rows=heavy_rows)
    assert marked.columns == [*docs.columns, "found"]
    got = {r["doc_id"]: (r["found"]["keep_id"], r["found"]["group_size"], r["found"]["kept"]) for r in marked.collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert exact_copies.drop_copies(docs.unionByName(docs)).count() == len(groups)


def bpe_lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("blocks, weights", [
    ([40, 9, 700, 1], [5.0, 3.0, 1.0, 0.4]),
    ([9000] + [400] * 19, [0.5371] + [0.0243] * 19),
    ([3000] + [5] * 999, [0.5] + [0.5 / 999] * 999),
])
def test_every_prefix_of_the_mix_is_within_one_block(blocks, weights):
    source, block, slots = mixing.plan(blocks, weights)
    assert sorted(slots) == list(range(sum(blocks)))
    left, w = np.array(blocks), np.array(weights)
    given, due = np.zeros(len(blocks)), np.zeros(len(blocks))
    for at in np.argsort(slots):
        assert block[at] == given[source[at]]
        given[source[at]] += 1
        step = 1.0  # one more slot, shared by weight among the sources that still owe blocks
        while step > 1e-9 and (owing := left - due > 1e-9).any():
            rate = np.where(owing, w, 0) / w[owing].sum()
            part = min(step, ((left - due)[owing] / rate[owing]).min())
            due, step = due + part * rate, step - part
        assert np.abs(given - due).max() < 1 + 1e-5


def test_small_sources_keep_their_own_weights(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "CASE WHEN id < 1500 THEN concat('s', id) WHEN id < 1510 THEN NULL ELSE 'large' END AS source")
    placed = mixing.place_documents(rows, {"s7": 3.0, "large": 5.0, "s8": 1.0}, block_rows=1).select("source", "mix.*").collect()
    weight = {r["source"]: r["weight"] for r in placed}
    assert len(placed) == 3000 and len(weight) == 1502 and weight["s7"] == pytest.approx(3 * weight[None]) and weight["large"] == pytest.approx(5 * weight["s9"])
    assert len({(r["source"], r["block"]) for r in placed}) == len({r["slot"] for r in placed})


def test_mixing_keeps_all_rows(docs):
    placed = mixing.place_documents(docs, {"a": 2.0, "b": 1.0}, block_rows=2, place="spot").select("doc_id", "source", "spot.*").collect()
    assert len(placed) == len(texts())
    blocks = {(r["source"], r["block"]): r["slot"] for r in placed}
    assert len(set(blocks.values())) == len(blocks)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and sorted(r["doc_id"] for r in mixed.collect()) == list(range(len(texts())))


def test_token_rows_restore_the_mixed_order(spark, docs):
    mixed = [r["doc_id"] for r in mixing.mix_sources(docs).collect()]
    tokens = corpus_pipeline.encode_tokens(spark, docs.orderBy(F.desc("doc_id")), "")
    assert [r["doc_id"] for r in tokens.orderBy("slot", "turn").collect()] == mixed


def test_license_statements(spark):
    rows = [(1, "Foo.\nReleased under the MIT License.\nAll rights reserved."), (2, "CC BY cc-by"), (3, "the license is under the table, mit"), (4, None)]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [b["label"] for b in found[1]["blocks"]] == ["mit"] and [(p["label"], p["word"]) for p in found[1]["phrases"]] == [("reserved", 6)]
    assert [p["word"] for p in found[2]["phrases"]] == [0, 2] and found[2]["n_words"] == 4
    assert not found[3]["blocks"] and found[4]["n_words"] == 0


def test_license_statements_over_several_lines(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:"
    text = f"Some tool\n\n{mit}\n" + "other words\n" * 40 + f"{bsd}\n\n{bsd}"
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["blocks"]
    assert [(b["label"], b["first_word"], b["last_word"], b["containment"]) for b in found] == [("mit", 2, 21, 1.0), ("bsd", 106, 126, 1.0), ("bsd", 127, 147, 1.0)]


def test_runs_of_template_words_miss_no_window():
    rng = random.Random(6)
    for _ in range(300):
        words = [rng.choice("abcdefxxxxxx") for _ in range(60)]
        need, window = rng.randint(2, 6), rng.randint(6, 12)
        runs = licenses._runs([(i, w) for i, w in enumerate(words) if w != "x"], need, need + 1, window)
        for i in range(len(words)):
            n = len({*words[i:i + window]} - {"x"})
            assert n < need or any(first < i + window and last >= i and m >= need for first, last, m in runs)
        assert all(last - first < window and len({*words[first:last + 1]} - {"x"}) == m >= need for first, last, m in runs)
        assert all(a[1] < b[0] for a, b in zip(runs, runs[1:]))


def test_filters_of_the_template_join_lose_nothing():
    rng = random.Random(5)
    words = "a b c d e f g h i j k l m n".split()
    templates = [(str(k), " ".join(rng.sample(words, rng.randint(2, 8)))) for k in range(20)]
    index = licenses.TemplateIndex(templates, {w: rng.randint(0, 9) for w in words}, 0.7)
    for _ in range(300):
        block = set(rng.sample(words, rng.randint(1, 12)))
        expected = {label for label, t in templates if len(block & set(t.split())) >= 0.7 * len(set(t.split())) - 1e-9}
        assert {label for label, _ in index.match(block)} == expected


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice("the river carries cold water past old stone houses and quiet fields".split()) for _ in range(60))
    bad = lambda: " ".join(rng.choice(["BUY!!", "NOW!!", "$$$", "CLICK###", "WIN%%%"]) + str(rng.randint(0, 99)) for _ in range(60))
    model = compression_quality.fit([good() for _ in range(60)], [bad() for _ in range(60)])
    assert sum(model.score(good()) >= 0.5 for _ in range(40)) + sum(model.score(bad()) < 0.5 for _ in range(40)) >= 76
    rows = spark.createDataFrame([(1, None, 1), (2, good(), 2)], "doc_id long, text string, score int")
    assert all(0 <= r["score"] <= 1 for r in compression_quality.score_texts(rows, model).collect())
    assert compression_quality.keep_good(rows, model).columns == rows.columns
    assert compression_quality.fit([], []).score("x") == 0.5


def test_main_text_of_pages(spark):
    page = "<html><head><title>t</title></head><body><div class=top>Our site</div><nav><a>Home</a></nav><div class=x><h1>T{0}</h1><p>Text &amp; {0}<b>bold</b><br>more<p>Last\n {0}</div><div class=comments>Me too {0}</div><footer>f{0}</footer>"
    rows = [(i, "http://h.example/a", page.format(i)) for i in range(4)] + [(9, None, None), (10, "odd", "<div>" * 3000 + "deep"), (11, "http://x.example", "plain")]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "T2 Text & 2bold more Last 2"
    assert (got[9], got[10], got[11]) == ("", "deep", "plain")


def test_vector_links(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(6, 8))
    rows = [(i, (centers[i % 6] + rng.normal(size=8) * rng.choice([0, 0.1, 0.4])).tolist(), i % 2) for i in range(240)]
    rows += [(300, None, 0), (301, [0.0] * 8, 0), (302, [math.nan] * 8, 0), (303, [1.0] * 8, None), (304, [1.0, None], 0), (305, [1.0, 2.0], 0)]
    sound = {i: (np.array(v), label) for i, v, label in rows[:240]}
    linked = [(a, b) for a, (x, p) in sound.items() for b, (y, q) in sound.items() if a < b and p == q and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93]
    links, part = Counter(i for pair in linked for i in pair), components([r[0] for r in rows], linked)
    found = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell_rows=30).collect()
    assert sorted(map(tuple, found)) == sorted((r[0], links[r[0]], part[r[0]]) for r in rows)


def test_vectors_under_null_and_repeated_ids(spark):
    x, near_x, y, near_y, z = [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [0.0, 1.0, 0.1], [0.0, 0.0, 1.0]
    rows = [(7, x), (7, z), (None, near_x), (None, y), (None, near_y), (9, x), (None, None)]
    found = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("label", F.lit(1)))
    assert Counter(map(tuple, found.collect())) == Counter([(7, 2, 7), (7, 0, 7), (None, 2, 7), (None, 1, None), (None, 1, None), (9, 2, 7), (None, 0, None)])


def test_counts_above_32_bits():
    row = {"ids": [1], "sizes": [3], "training": [True], "words": language_model._squeeze_sorted(np.arange(3, dtype="<u8")), "tokens": language_model._squeeze(np.array([1, 2, 0], "<u4"))}
    block, often = language_model.Block(row, 1), 2**33
    kept = language_model._expand(language_model._squeeze(np.full(3, often, "<i8")), "<i8")
    score = block.walk([kept], 3 * often, 3, 30.0)["score"][0]
    assert score == pytest.approx(3 * math.log10(1 / 3))


def test_text_groups(docs):
    sets = {}
    for i, t in enumerate(texts()):
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    part = components(sets, linked)
    got = sorted(map(tuple, near_texts.group_texts(docs).collect()))
    assert linked and got == sorted((i, len(s), part[i]) for i, s in sets.items())
    kept = near_texts.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(part.values())


def test_texts_under_null_and_repeated_ids(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(60)) for x in "abcd")
    rows = [(None, a), (5, a + " end"), (None, a + " end"), (None, b), (None, c), (7, c + " end"), (7, d), (9, d + " end"), (None, ""), (None, None), (3, " "), (3, " ")]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = Counter((r["doc_id"], r["component_id"]) for r in near_texts.group_texts(table).collect())
    assert got == Counter([(None, 5), (5, 5), (None, 5), (None, None), (None, 7), (7, 7), (7, 7), (9, 7), (None, None), (None, None), (3, 3), (3, 3)])
    kept = Counter(map(tuple, near_texts.keep_one_of_each(table).collect()))
    assert kept == Counter([(5, a + " end"), (None, b), (7, c + " end"), (7, d), (None, ""), (None, None), (3, " ")])


@pytest.mark.parametrize("order", [2, 3])
def test_likelihoods(docs, order, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_KEYS", 5000)
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts())}
    train = [t for i, t in tokens.items() if i % 4]
    grams = Counter(tuple(t[i:i + n]) for t in train for n in range(1, order + 1) for i in range(len(t) - n + 1))
    one = {g: c for g, c in grams.items() if len(g) == 1}
    total, mass = sum(one.values()), language_model.MASS
    for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 0, order=order).collect():
        base, score, text = 0.0, 0.0, tokens[r["doc_id"]]
        for i, w in enumerate(text):
            p = (grams[w,] + 0.5) / (total + 0.5 * (len(one) + 1))
            base += math.log10(p)
            for n in range(1, min(i, order - 1) + 1):
                history = tuple(text[i - n:i])
                p = (grams[*history, w] + mass * p) / (grams[history] + mass)
            score += math.log10(p)
        assert r["train_tokens"] == total and r["base_score"] == pytest.approx(base) and r["score"] == pytest.approx(score)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    path = new_work_folder(spark, "tokens")
    token_files.write_token_files(none, path, VOCABULARY)
    for result in (
        bpe.encode_texts(none, VOCABULARY), exact_copies.drop_copies(none), mixing.mix_sources(none), licenses.scan_licenses(none), near_texts.group_texts(none),
        near_vectors.link_vectors(vectors), language_model.score_texts(none, F.lit(True)), token_files.read_token_files(spark, path),
        main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0


def test_text_groups_are_joined_without_the_driver(docs):
    plan = near_texts.group_texts(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan
