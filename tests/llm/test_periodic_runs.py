"""Runs of repeated words against a search of every start and period."""

from __future__ import annotations

import random

from slotwise.llm.periodic_runs import find_runs, repeated_stretches


def plain_runs(words: list, min_words: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_repeats * period):
                part = words[start : start + length]
                if not any(part[q:] == part[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def sequences() -> list[list[str]]:
    """Made-up words: few letters, so that runs touch, overlap and nest."""
    rng = random.Random(5)
    out = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 300, ["a", "b"] * 4, ["a", "b"] * 3 + ["a"]]
    for letters in (1, 2, 2, 3, 5, 40):
        for _ in range(40):
            words: list[str] = []
            for _ in range(rng.randint(1, 5)):
                piece = [rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"[:letters]) for _ in range(rng.randint(1, 13))]
                words += (piece * rng.choice([1, 1, 3, 4, 5, 9]))[rng.randint(0, 3):]
            out.append(words)
    nested = (["x"] * 7 + ["y"]) * 5
    return [*out, nested, nested * 2 + ["z"] + nested]


def test_runs_equal_a_plain_search():
    import numpy as np

    for words in sequences():
        names = np.array([ord(w) for w in words], np.int64)
        assert [tuple(r) for r in repeated_stretches(names).tolist()] == plain_runs(words), words


def test_runs_of_documents(spark):
    texts = [" ".join(words) for words in sequences()]
    texts += [None, " \t\n ", "é é x " * 7, "\x1c \x1c\x0b\x1c\x0c\x1c\r\x1c\n\x1c\t\x1c", "w " * 200_000]
    rows = [(i if i % 9 else None, text, i, "clash") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, id string").repartition(3)
    found = sorted((r["doc_id"] or -1, r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in find_runs(docs).collect())
    expected = []
    for key, text, *_ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((key or -1, len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    assert found == sorted(expected)


def test_no_documents(spark):
    assert find_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
