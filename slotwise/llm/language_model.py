"""Log-probabilities of texts under a backoff automaton of n-grams.

The states are histories of up to ``order - 1`` tokens.  A state has an arc for
every token that followed its history in the training texts, and a failure arc
to the state of the history without its first token.  With c training
occurrences of the history and n of history and token, the arc's probability
is ``(n + mass * lower) / (c + mass)`` where ``lower`` is what the shorter history
gives; where n is 0 that is the failure arc's ``mass / (c + mass)`` times
``lower``.  The root gives ``(n + 0.5) / (N + 0.5 * (V + 1))``.  Over all tokens,
the unknown one included, every state sums to 1.

The automaton grows with the corpus, so no task holds it.  Texts are cut into
blocks of a bounded number of tokens; a block asks for the counts of its own
n-grams, sends the keys to the shards that add up all blocks' counts, and gets
back the part of the automaton that its texts pass through.  Only shards that
a block has keys for hear from it, so messages grow with the tokens.  One pass from left
to right then carries each text's state and adds up the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.bpe import small_batches
from slotwise.llm.common import stored

BLOCK_TOKENS = 1_500_000
SHARD_KEYS = 3_000_000
MASS = 30.0

_BLOCK = "block long, ids array<long>, sizes array<int>, training array<boolean>, words binary, tokens binary, n_training long"


class _Codes(dict):
    """Numbers for tokens in order of their first appearance; 0 ends a text."""

    def __missing__(self, token: bytes) -> int:
        self[token] = code = len(self) + 1
        return code


def _squeeze(values: np.ndarray) -> bytes:
    """Integers byte plane by byte plane, so that the small ones compress well."""
    import zstandard

    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _expand(data: bytes, kind: str) -> np.ndarray:
    import zstandard

    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _squeeze_sorted(keys: np.ndarray) -> bytes:
    return _squeeze(np.diff(keys, prepend=np.uint64(0)))


def _expand_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_expand(data, "<u8"), dtype=np.uint64)


def _tokenize(texts: DataFrame) -> DataFrame:
    """Blocks of whole texts as numbered tokens, with a 64-bit key per word."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        part, seq = TaskContext.get().partitionId(), 0
        ids, training, tokens, codes = [], [], [], _Codes()

        def block() -> pa.RecordBatch:
            # Frequent words get small numbers, and equally frequent ones rising keys: both compress better.
            words, stream = np.array([0, *map(xxhash.xxh3_64_intdigest, codes)], "<u8"), np.concatenate(tokens)
            order = np.lexsort((words, -np.bincount(stream, minlength=len(words))))
            number = np.argsort(order).astype("<u4")
            sizes = np.array([len(t) for t in tokens], np.int32)
            row = [(part << 32) + seq, ids, sizes, training, _squeeze_sorted(words[order]), _squeeze(number[stream]), int(sizes[np.array(training)].sum())]
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.binary(), pa.binary(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], ["block", "ids", "sizes", "training", "words", "tokens", "n_training"])

        size = 0
        for batch in small_batches(batches):
            for key, text, train in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or b"").lower().split()  # on bytes: only A-Z, and only ASCII white space
                tokens.append(np.array([*map(codes.__getitem__, words), 0], "<u4"))
                ids.append(key), training.append(bool(train))
                size += len(words) + 1
                if size >= BLOCK_TOKENS:
                    yield block()
                    ids, training, tokens, codes, size, seq = [], [], [], _Codes(), 0, seq + 1
        if ids:
            yield block()

    return texts.mapInArrow(blocks, _BLOCK)


class Block:
    """A block's texts and the keys of its n-grams."""

    def __init__(self, row: dict, order: int):
        self.ids, self.sizes = row["ids"], np.array(row["sizes"], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.training = np.repeat(np.array(row["training"], bool), self.sizes)
        word = _expand_sorted(row["words"])[_expand(row["tokens"], "<u4")]
        place = np.arange(len(word)) - np.repeat(self.starts, self.sizes)
        self.grams = []  # for each order: the sorted keys, and each token's place in them (-1: history too short)
        keys = word
        for n in range(order):
            if n:
                keys = np.append(np.uint64(0), keys[:-1]) * np.uint64(0x9E3779B97F4A7C15) + word
                keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                keys ^= keys >> np.uint64(32)
            known, at = np.unique(keys[place >= n], return_inverse=True)
            where = np.full(len(word), -1, np.int64)
            where[place >= n] = at
            self.grams.append((known, where))

    def counts(self, n: int) -> np.ndarray:
        """Occurrences of each n-gram in the block's training texts."""
        keys, where = self.grams[n]
        return np.bincount(where[self.training & (where >= 0)], minlength=len(keys)).astype("<u4")

    def walk(self, totals: list[np.ndarray], n_training: int, n_types: int, mass: float) -> dict:
        """Sums of arc weights for each text, given the counts of the n-grams."""
        seen = [np.where(where >= 0, np.append(t, 0)[where], 0).astype(np.float64) for (_, where), t in zip(self.grams, totals)]
        base = np.log10((seen[0] + 0.5) / (n_training + 0.5 * (n_types + 1)))
        weight = base
        for n in range(1, len(seen)):
            state = np.append(0.0, seen[n - 1][:-1])  # how often the history before each token occurred
            failure = np.log10(mass / (state + mass)) + weight
            arc = np.log10((seen[n] + mass * 10.0 ** weight) / (state + mass))
            weight = np.where(self.grams[n][1] < 0, weight, np.where(seen[n] > 0, arc, failure))
        total = lambda x: np.add.reduceat(x, self.starts)
        return {"id": self.ids, "n_tokens": self.sizes, "n_known": total((seen[0] > 0).astype(np.int64)), "base_score": total(base), "score": total(weight)}


def score_texts(docs: DataFrame, training: Column, order: int = 3, mass: float = MASS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens`` (the end included), ``n_known``
    (tokens met in training), ``train_tokens``, ``base_score`` (the root alone)
    and ``score``, all in log10.  Rows where ``training`` holds are learned from.

    Tokens are stretches without ASCII white space, A-Z lower-cased.  Defined
    cases: a null or empty text is the end token alone; a null ``training``
    means no; without training texts every token is as likely as any other;
    repeated rows count and are scored as often as they occur; an empty table
    gives an empty result; other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    blocks = stored(_tokenize(texts), "blocks")
    n_tokens, n_training = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.sum("n_training")).first()
    n_training = n_training or 0
    shards = max(1, -(-order * (n_tokens or 0) // SHARD_KEYS))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            block = Block(batch.to_pylist()[0], order)
            number = batch.column("block")[0].as_py()
            for n, (keys, _) in enumerate(block.grams):
                counts = block.counts(n)
                met, first = np.unique(_shard(keys, shards), return_index=True)
                cuts = list(zip(first, [*first[1:], len(keys)]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(n * shards + met.astype(np.int64)), pa.array([number] * len(cuts), pa.int64()),
                    pa.array([_squeeze_sorted(keys[a:b]) for a, b in cuts], pa.binary()),
                    pa.array([_squeeze(counts[a:b]) for a, b in cuts], pa.binary())], ["shard", "block", "keys", "counts"])

    def add_up(key: tuple, rows: pa.Table) -> pa.Table:
        keys = [_expand_sorted(x) for x in rows["keys"].to_pylist()]
        known, where = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([_expand(x, "<u4") for x in rows["counts"].to_pylist()])
        totals = np.bincount(where, counts, len(known)).astype("<i8")  # summed as doubles: exact up to 2^53
        answers = np.split(totals[where], np.cumsum([len(k) for k in keys])[:-1])
        # One more row tells how many different n-grams of the shard were trained on.
        return pa.table({
            "shard": pa.array([key[0].as_py()] * (len(keys) + 1), pa.int64()), "block": pa.array([*rows["block"].to_pylist(), None], pa.int64()),
            "totals": pa.array([*map(_squeeze, answers), None], pa.binary()), "types": pa.array([None] * len(keys) + [int((totals > 0).sum())], pa.int64())})

    asked = blocks.select("block", "ids", "sizes", "training", "words", "tokens").mapInArrow(ask, "shard long, block long, keys binary, counts binary")
    answers = stored(asked.groupBy("shard").applyInArrow(add_up, "shard long, block long, totals binary, types long"), "counts")
    n_types = answers.filter(F.col("block").isNull() & (F.col("shard") < shards)).agg(F.sum("types")).first()[0] or 0

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("shard")
        parts = [_expand(x, "<i8") for x in found["totals"].to_pylist()]
        edges = np.searchsorted(found["shard"].to_numpy(), np.arange(order + 1) * shards)
        totals = [np.concatenate([np.zeros(0, "<i8"), *parts[a:b]]) for a, b in zip(edges, edges[1:])]
        return pa.table(Block(block.to_pylist()[0], order).walk(totals, n_training, n_types, mass))

    scored = blocks.groupBy("block").cogroup(answers.filter("block is not null").select("block", "shard", "totals").groupBy("block")).applyInArrow(
        score, "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(n_training).cast("long").alias("train_tokens"), "base_score", "score")


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key; it rises with the key."""
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
