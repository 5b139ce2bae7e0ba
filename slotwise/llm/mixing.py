"""Interleave sources by target weights.

The documents of a source form blocks.  While all sources last, a source with
the share w of the weights owes its i-th block between the slots (i-1)/w and
i/w: the first is the block's release, the second its deadline.  When a source
has given all its blocks, the shares of the others grow.  In each slot the
released block with the earliest deadline goes out.  Every prefix of the order
then holds each source's share to within one block, however long it is.

The sources stay in a table, whatever their number, and join the documents by
name.  Only numbers reach the driver, which plans the slots: two per source and
a few per block.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from slotwise.llm.common import stored, unused_name

BLOCK_ROWS = 64
ROUNDING = 1e-6


def targets(blocks: np.ndarray, weights: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How many blocks all sources owe by the given times.  A source of weight
    w owes w blocks per unit of time until it has no more."""
    ends = blocks / weights
    order = np.argsort(ends, kind="stable")
    ended = np.searchsorted(ends[order], times, side="right")
    given = np.concatenate([[0], np.cumsum(blocks[order])])
    rates = np.concatenate([np.cumsum(weights[order][::-1])[::-1], [0.0]])
    return given[ended] + rates[ended] * times


def plan(blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Source, number within the source and slot of every block."""
    blocks, weights = np.asarray(blocks, np.int64), np.asarray(weights, float)
    source = np.repeat(np.arange(len(blocks)), blocks)
    block = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    release = np.floor(targets(blocks, weights, block / weights[source]) + ROUNDING).astype(np.int64)
    deadline = np.ceil(targets(blocks, weights, (block + 1) / weights[source]) - ROUNDING).astype(np.int64)
    coming = np.argsort(release, kind="stable")
    slots, ready, at = np.empty(len(source), np.int64), [], 0
    for slot in range(len(source)):
        while at < len(coming) and (release[coming[at]] <= slot or not ready):
            heapq.heappush(ready, (int(deadline[coming[at]]), int(coming[at])))
            at += 1
        slots[heapq.heappop(ready)[1]] = slot
    return source, block, slots


def place_documents(
    docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5, block_rows: int = BLOCK_ROWS,
    id_column: str = "doc_id", source_column: str = "source", place: str = "mix",
) -> DataFrame:
    """``docs`` with a struct column ``place``: the document's ``block`` within
    its source, the block's ``slot`` in the mixed order, the source's ``weight``
    and the document's ``turn``, by which the documents of a slot are sorted.

    ``weights`` gives sources their target weights; without it a source of n
    documents weighs n to the power ``smoothing``, which lifts small sources.
    A document's block follows from a hash of its id, so blocks hold
    ``block_rows`` documents on average and no document is ranked.

    Defined cases: a null source is a source; one without a given weight gets
    the smallest given one; repeated rows share a block; an empty table gives
    an empty result.  Other columns pass through, whatever their names.
    """
    spark = docs.sparkSession
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be positive")
    sizes = docs.groupBy(F.col(source_column).alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    weight = F.pow("rows", F.lit(float(smoothing)))
    if weights:
        named = StructType([StructField("name", docs.schema[source_column].dataType), StructField("given", DoubleType())])
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], named)
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left")
        weight = F.coalesce("given", F.lit(float(min(weights.values()))))
    sources = stored(sizes.select("source", F.ceil(F.col("rows") / block_rows).alias("blocks"), weight.alias("weight")).orderBy("source")
                     .withColumn("number", F.monotonically_increasing_id()), "sources")

    table = sources.select("number", "blocks", "weight").toArrow().sort_by("number")
    number, blocks, w = (table[c].to_numpy() for c in ("number", "blocks", "weight"))
    source, block, slot = plan(blocks, w)
    slots = stored(spark.createDataFrame(pa.table({"number": number[source], "block": block, "slot": slot})), "slots")

    own, rule, at, key, spot = (unused_name(docs, x) for x in ("own", "rule", "at", "key", "spot"))
    rules = sources.select(F.col("source").alias(own), F.struct("number", "blocks", (F.col("weight") / float(w.sum())).alias("share")).alias(rule))
    placed = docs.join(rules, F.col(source_column).eqNullSafe(F.col(own)))
    placed = placed.withColumn(at, F.struct(F.col(rule)["number"].alias("number"), F.pmod(F.xxhash64(F.col(id_column)), F.col(rule)["blocks"]).alias("block")))
    placed = placed.join(slots.select(F.struct("number", "block").alias(key), F.col("slot").alias(spot)), F.col(at) == F.col(key))
    return placed.withColumn(place, F.struct(
        F.col(at)["block"].alias("block"), F.col(spot).alias("slot"), F.col(rule)["share"].alias("weight"), F.xxhash64(F.col(id_column), F.lit(1)).alias("turn"),
    )).select(*docs.columns, place)


def mix_sources(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """All rows of ``docs`` in the mixed order: partitions, and so the files
    written from them, follow each other by slot."""
    place = unused_name(docs, "mix")
    placed = place_documents(docs, id_column=id_column, place=place, **options)
    order = [F.col(place)["slot"], F.col(place)["turn"]]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)
