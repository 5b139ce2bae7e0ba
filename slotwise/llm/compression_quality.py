"""Text quality by compression with dictionaries of good and bad text.

Two zstandard dictionaries are built from labelled texts.  A text is
compressed with each in pieces of ``PIECE`` bytes, so that the dictionary
counts all along a long text.  Good text comes out smaller with the good
dictionary: the difference of the two sizes over their sum, with the share by
which the text compresses below a quarter of its length (endless repetition),
goes through a logistic curve fitted on labelled texts that no dictionary saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.bpe import small_batches
from slotwise.llm.common import worker_state

PIECE = 2048
LEVEL = 3
DICTIONARY_BYTES = 32_768


def _pieces(text: str) -> list[bytes]:
    data = text.encode("utf-8")
    return [data[i:i + PIECE] for i in range(0, len(data), PIECE)]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for good and bad text and the weights of the curve.  The
    model's size is fixed, so it travels with the code of the tasks."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    WIDTH: ClassVar[int] = 3

    def features(self, text: str) -> tuple[float, ...]:
        good, bad = self._compressors()
        pieces = _pieces(text)
        g, b = (sum(len(c.compress(p)) for p in pieces) for c in (good, bad))
        if not pieces:
            return 1.0, 0.0, 0.0
        shrunk = (g + b) / 2 / sum(map(len, pieces))
        return 1.0, 10 * (b - g) / (b + g), 10 * max(0.0, 0.25 - shrunk)

    def score(self, text: str) -> float:
        """Probability that a text is good, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, self.features(text)), -500, 500))))

    def _compressors(self):
        state, key = worker_state(), ("quality", self.good, self.bad)
        if key not in state:
            state[key] = _compressor(self.good), _compressor(self.bad)
        return state[key]


def _compressor(dictionary: bytes):
    import zstandard

    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    prepared = zstandard.ZstdCompressionDict(dictionary)
    prepared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=prepared, write_content_size=False, write_dict_id=False)


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary of typical pieces; too few pieces serve as they are."""
    import zstandard

    pieces = [p for t in texts for p in _pieces(t)[:8]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def fit(good: list[str], bad: list[str]) -> QualityModel:
    """A model from labelled texts: every other text goes to the dictionaries,
    the rest to the curve.  With one class missing, the curve is flat at the
    share of good texts (one half when there are none at all)."""
    start = QualityModel(_dictionary(good[::2]), _dictionary(bad[::2]), (0.0,) * QualityModel.WIDTH)
    texts = [(t, 1.0) for t in good[1::2] or good] + [(t, 0.0) for t in bad[1::2] or bad]
    if not good or not bad:
        flat = 6.0 if good else -6.0 if bad else 0.0
        return QualityModel(start.good, start.bad, (flat, 0.0, 0.0))
    x, y = np.array([start.features(t) for t, _ in texts]), np.array([q for _, q in texts])
    w = np.zeros(QualityModel.WIDTH)
    for _ in range(50):  # Newton steps with a light ridge, which keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(len(w))
        w += np.clip(np.linalg.solve(slope, x.T @ (y - p) - 1e-2 * w), -5, 5)
    return QualityModel(start.good, start.bad, tuple(w.tolist()))


def train(docs: DataFrame, labels: DataFrame, rows: int = 1500, text_bytes: int = 16_384, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Fit a model on at most ``rows`` labelled documents of each class.

    The documents are drawn by a hash of their ids; of a longer text the
    ``text_bytes`` from a hashed place on are learned from, so what reaches
    the driver is at most ``2 * rows * text_bytes``.  Labels that are null are
    left out, and so are labelled ids without a document.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).dropna()
    order = [F.xxhash64("id"), F.col("id")]
    drawn = known.filter("label = 1").orderBy(*order).limit(rows).unionByName(known.filter("label = 0").orderBy(*order).limit(rows))
    text = F.coalesce(F.col(text_column), F.lit(""))
    at = F.pmod(F.xxhash64("id", F.lit(1)), F.greatest(F.length(text) - text_bytes // 4, F.lit(0)) + 1).cast("int") + 1
    found = docs.select(F.col(id_column).alias("id"), text_column).join(F.broadcast(drawn), "id").select("id", "label", F.substring(text, at, F.lit(text_bytes // 4)).alias("text"))
    sample = sorted((r["id"], r["label"], r["text"]) for r in found.collect())
    return fit([t for _, q, t in sample if q == 1], [t for _, q, t in sample if q == 0])


def score_texts(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, from the whole text.

    A map over the scan.  Null and empty texts get the curve's value for no
    evidence; repeated rows repeat their scores; an empty table gives an empty
    result; other columns are not read.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = [model.score(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    return docs.select(id_column, text_column).mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, model: QualityModel, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more."""

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(lambda t: model.score(t or ""))

    return docs.filter(score(F.coalesce(F.col(text_column), F.lit(""))) >= least)
