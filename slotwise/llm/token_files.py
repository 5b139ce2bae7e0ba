"""Token-id files for training: write a corpus as packed ids, read it back.

A data set is a folder of Parquet files whose rows are segments: the ids of
consecutive documents in one patched frame-of-reference payload, the documents'
keys and lengths, and the segment's place in the order.  Spark's writer commits
them, so a lost executor leaves no half-written file, and any storage that
Spark reaches will do.  Documents are in ascending order of their key across
files; rows that repeat a key follow each other by text.

Defined cases: a null text counts as empty and holds the end id alone; a null
key sorts first; an empty table gives a data set without segments; other
columns are not read.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.llm.bpe import BpeTokenizer
from slotwise.llm.common import worker_state
from slotwise.llm.packing import pack, unpack

SEGMENT_TOKENS = 1 << 18
_SEGMENT = "part int, segment int, first long, n_tokens long, keys array<long>, lengths array<long>, payload binary"
_ARROW = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
    ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("payload", pa.binary()),
])


class LibraryEncoder(BpeTokenizer):
    """Encodes new words with the ``tokenizers`` library; most words come back
    often and are remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        super().__init__(json.loads(library.to_str()))
        self.model = library.model

    def merge(self, word: str) -> tuple[int, ...]:
        if not (word.isascii() and word.isprintable()):  # those characters stand for themselves
            word = "".join([self.alphabet[b] for b in word.encode("utf-8")])
        return tuple([t.id for t in self.model.tokenize(word)])


def _encoder(path: str) -> LibraryEncoder:
    state = worker_state()
    if ("library", path) not in state:
        state["library", path] = LibraryEncoder(path)
    return state["library", path]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path``.

    One shuffle deals the texts out by ranges of the key; a task then encodes
    its range in order and holds one segment at a time.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(tokenizer_path), TaskContext.get().partitionId()
        keys, ids, size, first, segment = [], [], 0, 0, 0

        def flush() -> pa.RecordBatch:
            payload = pack(np.frombuffer(b"".join(ids), "<u4"))
            row = [[part], [segment], [first], [size], [keys], [[len(x) // 4 for x in ids]], [payload]]
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(row, _ARROW)], schema=_ARROW)

        for batch in batches:
            for key, found in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1)), strict=True):
                keys.append(key)
                ids.append(found + end)
                size += len(found) // 4 + 1
                if size >= SEGMENT_TOKENS:
                    yield flush()
                    keys, ids, size, first, segment = [], [], 0, first + size, segment + 1
        if keys:
            yield flush()

    key, text = F.col(id_column).cast("long").alias("key"), F.col(text_column).alias("text")
    ordered = docs.select(key, text).repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(encode, _SEGMENT).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, from the files: ``key``, ``start`` (ids of all
    documents before it), ``n_tokens`` (the end id included) and ``ids``
    (little-endian unsigned 32-bit integers)."""
    segments = spark.read.schema(_SEGMENT).parquet(path)
    # One row per written file part: a few bytes for each task of the writer.
    sizes = segments.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["payload"]).tobytes()
                ends = np.cumsum(row["lengths"]).tolist()
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["keys"], pa.int64()),
                    pa.array([row["first"] + a for a in starts], pa.int64()), pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary()),
                ], ["part", "key", "start", "n_tokens", "ids"])

    rows = segments.mapInArrow(decode, "part int, key long, start long, n_tokens long, ids binary")
    placed = rows.join(F.broadcast(before), "part")
    return placed.select("key", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def read_document(spark: SparkSession, path: str, key: int) -> list[int]:
    """The ids of one document, unpacking only the blocks that hold them."""
    row = spark.read.schema(_SEGMENT).parquet(path).filter(F.array_contains("keys", key)).first()
    if row is None:
        raise KeyError(key)
    at = row["keys"].index(key)
    start = sum(row["lengths"][:at])
    return unpack(bytes(row["payload"]), start, start + row["lengths"][at]).tolist()


