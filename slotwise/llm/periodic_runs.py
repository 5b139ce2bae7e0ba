"""Stretches of text that repeat themselves, by a dictionary of basic factors.

A basic factor is a stretch of 1, 2, 4, 8, ... words.  For each of these lengths
every place of a text gets the number of the factor that starts there; numbers
of one length come from pairs of numbers of half that length.  Where a factor
occurs again within a stretch of twice its length, the distance is the period
of the words between, and such places follow each other in arithmetic
progressions, one for each residue.  Places side by side with the same distance
extend each other to a whole run.  A run is proposed by every length between
its period and its own length, so copies are removed at the end.

Only factors that occur again in their text are kept for the next length, so
ordinary prose costs little more than its single words and pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MIN_WORDS = 6
MIN_REPEATS = 4
WORDS_AT_ONCE = 1 << 17

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeated_stretches(names: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in a sequence, sorted by start
    and period.

    ``names`` numbers the items; a negative number equals no other item and
    ends every run.  A run has the period ``p`` as its smallest, holds at least
    ``min_words`` items and ``min_repeats`` (2 or more) periods, and cannot be
    extended to either side.
    """
    found = []
    size, names = 1, names.astype(np.int64)
    places = np.flatnonzero(names >= 0)
    keys = names[places]
    while len(places) > 1 and size < len(names):
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        again = keys[1:] == keys[:-1]
        gaps = np.diff(places)

        close = again & (gaps <= size)
        at, period = places[:-1][close], gaps[close]
        if len(at):
            order = np.argsort(at)
            at, period = at[order], period[order]
            first = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(period) != 0)])
            last = np.r_[first[1:], len(at)] - 1
            length = at[last] - at[first] + size + period[first]
            long = length >= np.maximum(min_words, min_repeats * period[first])
            found.append(np.stack([at[first], length, period[first]], axis=1)[long])

        repeated = np.r_[again, False] | np.r_[False, again]
        numbers = np.full(len(names) + size, -1)
        numbers[places[repeated]] = np.cumsum(np.r_[True, ~again])[repeated]
        places = np.sort(places[repeated])
        places = places[numbers[places + size] >= 0]
        keys = numbers[places] * (len(names) + 1) + numbers[places + size]
        size *= 2
    if not found:
        return np.empty((0, 3), np.int64)
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _describe(texts: list[list[bytes]], min_words: int, min_repeats: int) -> tuple[list[list[dict]], list[bytes]]:
    """Runs and collapsed text of each text, all searched in one sequence."""
    names, starts = [], []
    for words in texts:
        starts.append(len(names))
        numbers: dict[bytes, int] = {}
        base = len(names)
        names.extend([numbers.setdefault(word, base + len(numbers)) for word in words])
        names.append(-1)
    runs = repeated_stretches(np.array(names, np.int64), min_words, min_repeats)
    bounds = np.searchsorted(runs[:, 0], np.array([*starts, len(names)]))
    listed, collapsed = [], []
    for words, start, low, high in zip(texts, starts, bounds[:-1], bounds[1:]):
        own = runs[low:high] - [start, 0, 0]
        if len(own):
            kept = np.ones(len(words), bool)
            for at, length, period in own.tolist():
                kept[at + period : at + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        listed.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
        collapsed.append(b" ".join(words))
    return listed, collapsed


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """One row per document: its id, ``n_words``, its ``runs`` (array of
    ``start, length, period`` in words from 0, by start and period) and
    ``collapsed``, the text with each run cut down to its first period and words
    joined by one space.

    Words are divided by ASCII white space.  Defined cases: a null or blank text
    has no words, no runs and an empty ``collapsed``; rows with a repeated or
    null id are handled one by one; other columns are left out.

    A map over the scan without a shuffle.  Texts are searched whole; short ones
    are searched together, up to ``WORDS_AT_ONCE`` words.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, waiting, n_words = 0, [], 0
            texts = batch.column(1).cast(pa.binary())
            for row in range(batch.num_rows):
                waiting.append((texts[row].as_py() or b"").split())
                n_words += len(waiting[-1])
                if n_words < WORDS_AT_ONCE and row + 1 < batch.num_rows:
                    continue
                runs, collapsed = _describe(waiting, min_words, min_repeats)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(waiting)), pa.array([len(words) for words in waiting], pa.int64()),
                    pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.binary()).cast(pa.string()),
                ], ["id", "n_words", "runs", "collapsed"])
                done, waiting, n_words = row + 1, [], 0

    found = docs.select(id_column, text_column).mapInArrow(
        search, f"id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumnRenamed("id", id_column)
