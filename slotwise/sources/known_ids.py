"""Which row ids a job has taken so far, as bitmaps in an append-only table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.operators.bitmaps import BITS, bit_is_set
from slotwise.sources.tables import append_table, read_appendable, was_created

SCHEMA = "load string, bucket bigint, ids binary"
CLOSED_RANGES = 64


class KnownIds:
    """Ids below ``path``, one bitmap for each load and 32,768 ids."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def exist(self) -> bool:
        """Whether any load was recorded, an empty one included."""
        return was_created(self.spark, self.path)

    def loads(self) -> list[str]:
        """The names of all recorded loads that held rows."""
        return [r[0] for r in read_appendable(self.spark, self.path, SCHEMA).select("load").distinct().collect()]

    def add(self, rows: DataFrame, load: str) -> None:
        """Record the ``id`` of each row, in one atomic step."""
        ids = rows.where(F.col("id").isNotNull()).groupBy(F.lit(load).alias("load"), F.bitmap_bucket_number("id").alias("bucket"))
        append_table(ids.agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids")), self.path)

    def missing_from(self, rows: DataFrame) -> DataFrame:
        """The rows whose ``id`` no load has recorded.

        The longest ranges of ids that are known without a gap become filters on
        ``id``, which spare the scan their row groups; the bitmaps decide about
        the rest.
        """
        known = read_appendable(self.spark, self.path, SCHEMA).groupBy("bucket").agg(F.bitmap_or_agg("ids").alias("_known"))
        full = known.where(F.bitmap_count("_known") == BITS).select("bucket", F.floor(F.col("bucket") / (1 << 20)).alias("group"))
        full = full.withColumn("stretch", F.col("bucket") - F.row_number().over(Window.partitionBy("group").orderBy("bucket")))
        ranges = full.groupBy("group", "stretch").agg(F.min("bucket").alias("first"), F.max("bucket").alias("last"))
        open_rows = rows
        for row in ranges.orderBy((F.col("first") - F.col("last")).asc()).limit(CLOSED_RANGES).collect():
            # Bucket b holds the ids from (b - 1) * 32,768 + 1 on.
            open_rows = open_rows.where(~F.col("id").between((row["first"] - 1) * BITS + 1, row["last"] * BITS))
        keyed = open_rows.withColumn("_bucket", F.bitmap_bucket_number("id")).join(known.withColumnRenamed("bucket", "_bucket"), "_bucket", "left")
        return keyed.where(~bit_is_set("_known", F.bitmap_bit_position("id"))).select(*rows.columns)
