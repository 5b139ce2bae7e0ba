"""Byte-pair encoding of whole texts and decoding back to vocabulary strings.

The vocabulary file is a ``tokenizers`` JSON file of kind BPE with word ends
(normaliser, split pattern, byte-level alphabet, merges).  A word's symbols
form a doubly linked list; a priority queue holds the mergeable neighbours by
merge rank, and entries whose neighbours have changed since are skipped when
they come up.  A word of n symbols costs O(n log n), however long it is.

Defined cases: a null text encodes as an empty one, to no ids; an empty table
gives an empty result; repeated rows give repeated results; other columns are
not read.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from slotwise.llm.common import worker_state

CACHED_WORDS = 400_000
BYTES_AT_ONCE = 2_000_000


class BpeTokenizer:
    """Encoder and decoder for one vocabulary file.

    ``encode`` returns ids packed as little-endian unsigned 32-bit integers,
    which is how they are cached, joined, hashed and stored.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or spec.get("post_processor"):
            raise ValueError("expected a BPE vocabulary without byte fallback or post-processor")
        self.vocab: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.merges = {}
        for rank, (left, right) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            self.merges[self.vocab[left], self.vocab[right]] = (rank, self.vocab[left + right])
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in self.vocab.items()} | {i: s for s, i in self.added.items()}
        self._added = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})")
        self._splits = [_split_pattern(spec["pre_tokenizer"], characters) for characters in (0x80, 0x10000, 0x110000)]
        self._steps = _normaliser_steps(spec["normalizer"])
        self.alphabet = _byte_alphabet()
        self._inner = [self.vocab.get(c) for c in self.alphabet]
        self._last = [self.vocab.get(c + self.word_end) for c in self.alphabet]
        self._words = _Words(self.merge)

    @classmethod
    def load(cls, path: str) -> BpeTokenizer:
        """The tokenizer of a file, loaded once per worker process."""
        state = worker_state()
        if ("bpe", path) not in state:
            with open(path, encoding="utf-8") as f:
                state["bpe", path] = cls(json.load(f))
        return state["bpe", path]

    def encode(self, text: str) -> bytes:
        """Packed ids of a text."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Packed ids of each text, in order; a null text has none.

        No token spans white space, so texts are cut there.  Arrow numbers the
        different stretches of some megabytes of text; only those are encoded.
        """
        size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + BYTES_AT_ONCE)))
            stretches = pc.ascii_split_whitespace(pc.fill_null(texts[start:stop], ""))
            numbered = stretches.flatten().dictionary_encode()
            values, place = self._encode_stretches(numbered.dictionary)
            ids = values.take(pa.array(place[numbered.indices.to_numpy()]))
            data, ends = memoryview(ids.buffers()[2]), np.frombuffer(ids.buffers()[1], np.int64)
            at = 0
            for end in ends[np.cumsum(stretches.value_lengths().to_numpy())].tolist():
                yield bytes(data[at:end])
                at = end
            start = stop

    def _encode_stretches(self, stretches: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Packed ids of stretches without ASCII white space, and the place of
        each stretch among them.  Few characters make a fast split pattern, so
        stretches of only such characters are taken together."""
        narrow = pc.string_is_ascii(stretches).to_numpy(zero_copy_only=False)
        wide = pc.match_substring_regex(stretches, "[\U00010000-\U0010ffff]").to_numpy(zero_copy_only=False)
        kinds = [np.flatnonzero(x) for x in (narrow, ~narrow & ~wide, wide)]
        if len(self._words) > CACHED_WORDS:
            for word in list(islice(self._words, CACHED_WORDS // 2)):
                del self._words[word]
        ids = b"".join(self._encode_kind(stretches.take(pa.array(k)), split) for k, split in zip(kinds, self._splits) if len(k))
        ids = np.frombuffer(ids, "<u4")
        between = ids == _BETWEEN
        ends = 4 * (np.flatnonzero(between) - np.arange(len(stretches)))
        buffers = [None, pa.py_buffer(np.concatenate([[0], ends])), pa.py_buffer(ids[~between])]
        place = np.empty(len(stretches), np.int64)
        place[np.concatenate(kinds)] = np.arange(len(stretches))
        return pa.Array.from_buffers(pa.large_binary(), len(stretches), buffers), place

    def _encode_kind(self, stretches: pa.Array, split: re.Pattern) -> bytes:
        """Packed ids of all stretches, with ``_BETWEEN`` after each."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(stretches)], stretches), " ")[0].as_py()
        mark = "\0"
        while mark in text:
            mark += "\0"
        text = text.replace(" ", f" {mark} ") + f" {mark}"
        self._words[mark] = _pack([_BETWEEN])
        ids = []
        for i, part in enumerate(self._added.split(text)):
            if i % 2:
                ids.append(_pack([self.added[part]]))
                continue
            for step in self._steps:
                part = step(part)
            ids.extend(map(self._words.__getitem__, split.findall(part)))
        del self._words[mark]
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The vocabulary strings of packed ids, joined by single spaces."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def merge(self, word: str) -> tuple[int, ...]:
        """Apply the merges to one word, lowest rank first, leftmost first."""
        data = word.encode("utf-8")
        symbols = [self._inner[b] for b in data[:-1]]
        symbols.append(self._last[data[-1]])
        if None in symbols:  # bytes outside the vocabulary are left out
            symbols = [s for s in symbols if s is not None]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        merges, queue = self.merges, []
        for i in range(n - 1):
            if (found := merges.get((symbols[i], symbols[i + 1]))) is not None:
                queue.append((found[0], i, found[1]))
        heapq.heapify(queue)
        while queue:
            rank, i, merged = heapq.heappop(queue)
            j = after[i]
            if symbols[i] < 0 or j < 0 or merges.get((symbols[i], symbols[j])) != (rank, merged):
                continue  # a neighbour was merged away after this entry was queued
            symbols[i], symbols[j] = merged, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
                if (found := merges.get((merged, symbols[after[j]]))) is not None:
                    heapq.heappush(queue, (found[0], i, found[1]))
            if (h := before[i]) >= 0 and (found := merges.get((symbols[h], merged))) is not None:
                heapq.heappush(queue, (found[0], h, found[1]))
        return tuple(s for s in symbols if s >= 0)


def _pack(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


#: Stands after the ids of a stretch; no vocabulary is that large.
_BETWEEN = 2**32 - 1


class _Words(dict):
    """Packed ids by word, worked out when first asked for."""

    def __init__(self, merge: Callable[[str], Sequence[int]]):
        self.merge = merge

    def __missing__(self, word: str) -> bytes:
        ids = _pack(self.merge(word))
        if len(word) <= 64:
            self[word] = ids
        return ids


#: Unicode white space, to stand inside a character class.
_WHITE_SPACE = r"\t-\r \x85\xa0  -     　"


def _split_pattern(spec: dict, characters: int) -> re.Pattern:
    """The pattern whose matches are the words, from a pre-tokenizer that
    keeps matches and then maps bytes to characters; for texts of characters
    below a number."""
    split, level = spec["pretokenizers"]
    if split["type"] != "Split" or not split["invert"] or split["behavior"] != "Removed" or level["type"] != "ByteLevel" or level["add_prefix_space"] or level["use_regex"]:
        raise ValueError("expected a pre-tokenizer that keeps the matches of one pattern, then works on bytes")
    pattern = split["pattern"]["Regex"].replace(r"\s", _WHITE_SPACE)
    for kind in "LN":
        pattern = pattern.replace(rf"\p{{{kind}}}", _ranges(kind, characters))  # they stand inside brackets
    return re.compile(pattern)


@functools.cache
def _ranges(kind: str, characters: int) -> str:
    """The characters of a general category's first letter, as ranges for a
    character class, by the Unicode version of ``unicodedata``."""
    flags = np.fromiter((unicodedata.category(chr(c))[0] == kind for c in range(characters)), bool, characters)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2))


def _normaliser_steps(spec: dict) -> list:
    """Text functions of the normaliser's steps, in order."""
    steps = []
    for step in spec["normalizers"] if spec["type"] == "Sequence" else [spec]:
        if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
            steps.append(lambda text, form=step["type"]: text if text.isascii() else unicodedata.normalize(form, text))
        elif step["type"] == "Lowercase":
            steps.append(lambda text: text.lower() if text.isascii() else text.replace("Σ", "σ").lower())  # a final sigma is lower-cased like any other
        elif step["type"] == "Replace" and step["pattern"].get("Regex") == r"\s+":
            pattern = re.compile(f"[{_WHITE_SPACE}]+")
            steps.append(lambda text, pattern=pattern, content=step["content"]: pattern.sub(content, text))
        else:
            raise ValueError(f"unknown normaliser step {step['type']}")
    return steps


def _byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable and no space, else the next unused one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def encode_texts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", decoded: bool = False) -> DataFrame:
    """One row per document: its id, its token ids packed as little-endian
    unsigned 32-bit integers (``ids``) and their number (``n_tokens``); with
    ``decoded`` also the text that the ids decode to.

    A map over the scan without a shuffle; memory is one Arrow batch and the
    bounded word cache.
    """
    id_type = docs.schema[id_column].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BpeTokenizer.load(tokenizer_path)
        for batch in batches:
            encoded = tokenizer.encode_all(batch.column(1))
            for rows in small_batches([batch]):
                ids = list(islice(encoded, rows.num_rows))
                columns = {"id": rows.column(0), "ids": pa.array(ids, pa.binary()), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64())}
                if decoded:
                    columns["decoded"] = pa.array([tokenizer.decode(x) for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = f"id {id_type.simpleString()}, ids binary, n_tokens long" + ", decoded string" * decoded
    return docs.select(id_column, text_column).mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, tokenizer_path: str, id_column: str = "doc_id") -> DataFrame:
    """``encoded`` (as ``encode_texts`` returns it) with the decoded text added."""
    id_type = encoded.schema[id_column].dataType

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BpeTokenizer.load(tokenizer_path)
        for batch in small_batches(batches):
            ids = batch.column(1).to_pylist()
            texts = pa.array([tokenizer.decode(x or b"") for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["id", "ids", "n_tokens", "decoded"])

    columns = f"id {id_type.simpleString()}, ids binary, n_tokens long, decoded string"
    return encoded.select(id_column, "ids", "n_tokens").mapInArrow(decode, columns).withColumnRenamed("id", id_column)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that stay small when texts are long."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
