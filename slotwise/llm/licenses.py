"""Licence statements in texts: fixed phrases, and an exact set-similarity
join of text blocks with statement templates.

A block is a run of words, whatever lines they stand on, of at most twice the
longest template.  It matches a template when it holds at least ``threshold``
of the template's distinct words.  The join looks at few texts closely: words
are ordered by how many documents hold them, rarest first; a match must share
one of the template's rarest words (prefix filter), the text must have enough
template words at all (length filter), and enough must be left after the first
shared one (position filter).  The filters lose no match.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.bpe import small_batches
from slotwise.llm.common import lower_ascii_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that name a licence wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Public wordings of licence statements, by label.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under cc by sa"),
    ("cc-by", "licensed under a creative commons attribution international license"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "this work is licensed under the gnu general public license version"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

_MATCH = "array<struct<label: string, first_word: long, last_word: long, containment: double>>"


class TemplateIndex:
    """Templates prepared for the join: their words by rising frequency, and
    for each prefix word the templates it can start a match with."""

    def __init__(self, templates: list[tuple[str, str]], frequency: dict[str, int], threshold: float):
        self.templates = []
        self.starts: dict[str, list[tuple[int, int]]] = {}
        vocabulary = set()
        for label, wording in templates:
            words = sorted(set(WORD.findall(lower_ascii_text(wording))), key=lambda w: (frequency.get(w, 0), w))
            need = max(1, ceil(threshold * len(words) - 1e-9))
            for at, word in enumerate(words[:len(words) - need + 1]):
                self.starts.setdefault(word, []).append((len(self.templates), at))
            self.templates.append((label, frozenset(words), need, len(WORD.findall(wording))))
            vocabulary.update(words)
        self.rank = {w: (frequency.get(w, 0), w) for w in vocabulary}
        self.prefixes = frozenset(self.starts)
        self.vocabulary = frozenset(vocabulary)
        self.window = 2 * max((len(WORD.findall(w)) for _, w in templates), default=1)

    def candidates(self, words: set[str]) -> list[tuple[int, int]]:
        """Number and shared words of every template that a set of words matches."""
        if self.prefixes.isdisjoint(words):
            return []
        shared = sorted(self.vocabulary & words, key=self.rank.__getitem__)
        found, seen = [], set()
        for at, word in enumerate(shared):
            for k, position in self.starts.get(word, ()):
                _, template, need, _ = self.templates[k]
                if k in seen or len(shared) < need or min(len(template) - position, len(shared) - at) < need:
                    continue
                seen.add(k)
                if (common := len(template & words)) >= need:
                    found.append((k, common))
        return found

    def match(self, words: set[str]) -> list[tuple[str, float]]:
        """Label and containment of every template that a set of words matches."""
        return [(self.templates[k][0], common / len(self.templates[k][1])) for k, common in self.candidates(words)]

    def blocks(self, words: list[str], held: set[str]) -> list[tuple[int, int, str, float]]:
        """First and last word, label and containment of the blocks of a text
        that match a template.  ``held`` are the text's distinct words: a block
        matches nothing that the whole text does not."""
        if not (matched := self.candidates(held)):
            return []
        places = [(i, w) for i, w in enumerate(words) if w in self.vocabulary]
        found = []
        for k, _ in matched:
            label, template, need, length = self.templates[k]
            own = [(i, w) for i, w in places if w in template]
            found += [(first, last, label, n / len(template)) for first, last, n in _runs(own, need, length, self.window)]
        return sorted(found)


def _runs(places: list[tuple[int, str]], need: int, length: int, window: int) -> list[tuple[int, int, int]]:
    """First place, last place and distinct words of runs, one after the other,
    that hold ``need`` distinct words within ``window`` places.  A run goes on
    over words that it lacks, past repeated ones only up to ``length``."""
    runs, count, left, at = [], Counter(), 0, 0
    while at < len(places):
        last, word = places[at]
        count[word] += 1
        while last - places[left][0] >= window or count[places[left][1]] > 1:
            count[places[left][1]] -= 1
            left += 1
        at += 1
        if at - left < need or len(held := {w for _, w in places[left:at]}) < need:
            continue
        first = places[left][0]
        for more in range(at, len(places)):
            place, word = places[more]
            if place - first >= window or word in held and place - first >= length:
                break
            if word not in held:
                held.add(word)
                last, at = place, more + 1
        runs.append((first, last, len(held)))
        count, left = Counter(), at
    return runs


def _places(words: list[str], phrase: list[str]) -> list[int]:
    n, first = len(phrase), phrase[0]
    return [i for i, w in enumerate(words) if w == first and words[i:i + n] == phrase]


def word_frequency(docs: DataFrame, words: set[str], text_column: str = "text") -> dict[str, int]:
    """In how many documents each of the given words occurs."""
    wanted = frozenset(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                found.update(wanted.intersection(WORD.findall(lower_ascii_text(text or ""))))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    counts = docs.select(text_column).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"]: r["n"] for r in counts.collect()}


def scan_licenses(
    docs: DataFrame, templates: list[tuple[str, str]] | None = None, phrases: dict[str, str] | None = None, threshold: float = 0.9,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_words``, the ``phrases`` found (label
    and first word of each place) and the ``blocks`` that match a template
    (label, first and last word, containment).

    Two maps over the scan, the first for the frequency of the templates'
    words.  Defined cases: a null or empty text has no words and no matches;
    repeated rows repeat their result; an empty table gives an empty result;
    other columns are not read.
    """
    templates = TEMPLATES if templates is None else templates
    listed = [(WORD.findall(lower_ascii_text(p)), label) for p, label in (PHRASES if phrases is None else phrases).items()]
    vocabulary = {w for _, wording in templates for w in WORD.findall(lower_ascii_text(wording))}
    index = TemplateIndex(templates, word_frequency(docs, vocabulary, text_column), threshold)
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = pa.schema([
        ("n_words", pa.int64()), ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
        ("blocks", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("containment", pa.float64())]))),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                text = lower_ascii_text(text or "")
                words = WORD.findall(text)
                held = set(words)
                places = [{"label": label, "word": i} for phrase, label in listed if held.issuperset(phrase) for i in _places(words, phrase)]
                blocks = [{"label": label, "first_word": first, "last_word": last, "containment": c} for first, last, label, c in index.blocks(words, held)]
                rows.append((len(words), places, blocks))
            columns = [pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *schema.names])

    out = f"id {id_type}, n_words long, phrases array<struct<label: string, word: long>>, blocks {_MATCH}"
    return docs.select(id_column, text_column).mapInArrow(scan, out).withColumnRenamed("id", id_column)
