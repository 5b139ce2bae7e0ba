"""Ranks over a total order without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import materialize


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", dtype: str = "int") -> DataFrame:
    """Add a 1-based position under ``order`` (which must be a total order).

    The rows are range-partitioned and sorted by ``order``; each row gets its
    position within its partition, and a small per-partition row count (one
    row per partition, broadcast) turns that into a global position.  No
    single task ever holds more than one partition.  The sorted, tagged rows
    are checkpointed once, so the counts and the positions come from the same
    partitioning even if a stage is recomputed.  ``dtype`` is the rank's type
    (``long`` where the ranked rows may exceed the int range).
    """
    tagged = df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    sorted_df = materialize(tagged)
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    ranked = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_offset") + within + 1).cast(dtype))
    return ranked.drop("_pid", "_mid", "_offset")


def exclusive_running_sum(df: DataFrame, order: list[Column], weight: str, name: str = "offset") -> DataFrame:
    """Add the sum of ``weight`` over all rows before each row under ``order``
    (a total order), computed range partition by range partition.

    Used to give each group (e.g. a file) the first position of a dense
    numbering of its members without ordering the members themselves.
    """
    tagged = materialize(df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid")))
    before = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(weight).over(before), F.lit(0))
    sizes = tagged.groupBy("_pid").agg(F.sum(weight).alias("_s"))
    bases = sizes.select("_pid", (F.sum("_s").over(Window.orderBy("_pid")) - F.col("_s")).alias("_base"))
    out = tagged.withColumn("_within", within).join(F.broadcast(bases), "_pid")
    return out.withColumn(name, (F.col("_base") + F.col("_within")).cast("long")).drop("_pid", "_within", "_base")


def top_ranked(df: DataFrame, order: list[Column], limit: int, name: str = "rank") -> DataFrame:
    """The first ``limit`` rows under ``order`` with their 1-based rank.

    Planned as a per-partition top-k and one merge of at most ``limit`` rows
    per partition; the limit is the point of the query.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
