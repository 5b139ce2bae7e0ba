"""Shards of nearly equal size through a fixed number of virtual slots.

A record's hash names one of some thousand slots for good.  A small table says
which shard holds each slot.  Only this table changes when shards are added or
have grown apart: slots move, one by one, from shards above the mean to the
emptiest ones, and all other records stay where they are.  Each state of the
table is kept as a version of its own.

All of it is DataFrame work.  Sorting and counting happen within slots, so no
task handles a whole shard, and whatever is broadcast has one row for each slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.llm.common import unused_name
from slotwise.sources.tables import TableStore

SLOTS = 8192
SLOT_MAP = "slot_map"
SLOT_MAP_SCHEMA = T.StructType([T.StructField("slot", T.IntegerType()), T.StructField("shard", T.IntegerType())])


def slot_of(*columns: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record.

    Hash everything that tells records apart: a key that many records share
    would put them all into one slot.  Nulls are hashed like any value.
    """
    return F.pmod(F.xxhash64(*columns), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame, slot: str, size: str) -> DataFrame:
    """``slot, rows, bytes`` of each slot in use."""
    return records.groupBy(F.col(slot).alias("slot")).agg(F.count(F.lit(1)).alias("rows"), F.sum(size).cast("long").alias("bytes"))


class SlotMap:
    """The stored versions of one table of slots and their shards."""

    def __init__(self, spark: SparkSession, folder: str, slots: int = SLOTS):
        self.spark, self.slots, self.tables = spark, slots, TableStore(spark, folder)

    def read(self) -> DataFrame:
        """``slot, shard`` of the newest version."""
        return self.tables.read(SLOT_MAP, SLOT_MAP_SCHEMA)

    def create(self, shards: int) -> int:
        """Start with slots dealt to the shards in turn; returns the version."""
        slots = self.spark.range(0, self.slots, 1, 1).select(F.col("id").cast("int").alias("slot"))
        return self.tables.publish(SLOT_MAP, slots.withColumn("shard", F.col("slot") % shards))

    def rebalance(self, loads: DataFrame, shards: int) -> int:
        """Store a version for ``shards`` shards in which all hold about the same
        number of bytes; returns the version."""
        return self.tables.publish(SLOT_MAP, rebalanced(self.read(), loads, shards))


def rebalanced(slot_map: DataFrame, loads: DataFrame, shards: int) -> DataFrame:
    """``slot_map`` edited so that every shard holds about the mean.

    A shard keeps its largest slots up to the mean (one at least).  The rest,
    and the slots of shards that are given up, go to the emptiest shard each,
    largest first.  Empty slots stay, unless their shard is given up.
    """
    known = slot_map.join(F.broadcast(loads), "slot", "left").select("slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes"))
    largest = Window.partitionBy("shard").orderBy(F.col("bytes").desc(), "slot")
    mean = F.sum("bytes").over(Window.partitionBy()) / shards
    stays = (F.sum("bytes").over(largest.rowsBetween(Window.unboundedPreceding, 0)) <= mean) | (F.row_number().over(largest) == 1) | (F.col("bytes") == 0)
    marked = known.withColumn("stays", stays & (F.col("shard") < shards))

    all_shards = slot_map.sparkSession.range(0, shards, 1, 1).select(F.col("id").cast("int").alias("shard"), F.lit(0).cast("long").alias("held"))
    parts = marked.select("shard", F.when(F.col("stays"), F.col("bytes")).alias("held"), F.when(~F.col("stays"), F.struct("bytes", "slot")).alias("freed"))
    by_shard = parts.unionByName(all_shards, allowMissingColumns=True).groupBy("shard").agg(F.sum("held").alias("bytes"), F.collect_list("freed").alias("freed"))
    state = by_shard.agg(
        F.sort_array(F.collect_list(F.when(F.col("shard") < shards, F.struct("bytes", "shard")))).alias("held"),
        F.sort_array(F.flatten(F.collect_list("freed")), asc=False).alias("freed"))

    def give(state: Column, slot: Column) -> Column:
        emptiest, others = state["held"][0], F.slice(state["held"], 2, shards)
        grown = F.struct((emptiest["bytes"] + slot["bytes"]).alias("bytes"), emptiest["shard"].alias("shard"))
        move = F.struct(slot["slot"].alias("slot"), emptiest["shard"].alias("shard"))
        return F.struct(F.sort_array(F.concat(others, F.array(grown))).alias("held"), F.concat(state["moves"], F.array(move)).alias("moves"))

    nothing = F.array().cast("array<struct<slot:int,shard:int>>")
    moves = state.select(F.explode(F.aggregate("freed", F.struct("held", nothing.alias("moves")), give)["moves"]).alias("move")).select("move.*")
    return marked.filter("stays").select("slot", "shard").unionByName(moves)


def place_records(records: DataFrame, slot_map: DataFrame, loads: DataFrame, slot: str, order: list[str], place: str = "place") -> DataFrame:
    """``records`` with a struct column ``place``: the ``shard`` and the
    ``position`` in it, counted from 0 without gaps.

    ``order`` sorts the records of one slot (nulls first); records that are
    equal in it take their positions in any order.  Defined cases: an empty
    table gives an empty result; other columns pass through, whatever their
    names.
    """
    found = unused_name(records, "found")
    before = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(F.broadcast(loads), "slot").select(
        F.struct("slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")).alias(found))
    rank = F.row_number().over(Window.partitionBy(slot).orderBy(*order))
    placed = records.join(F.broadcast(starts), F.col(slot) == F.col(found)["slot"])
    where = F.struct(F.col(found)["shard"].alias("shard"), (F.col(found)["start"] + rank - 1).alias("position"))
    return placed.select(*records.columns, where.alias(place))
