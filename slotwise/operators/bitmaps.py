"""Sets of row ids as bitmaps: which rows are known, and fetching few of many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 15
MOST_BITMAPS = 1 << 14


def bit_is_set(bitmap: Column | str, position: Column) -> Column:
    """Whether a bitmap of ``bitmap_construct_agg`` holds ``position`` (null: no)."""
    byte = F.conv(F.hex(F.substring(bitmap, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


def fetch_rows(table: DataFrame, chosen: DataFrame, key: str = "id") -> DataFrame:
    """The rows of a large ``table`` whose ``key`` is in ``chosen``, with the
    columns of both.

    A bitmap over hashed keys is broadcast first, so that wide rows nobody asked
    for are dropped where they are read; only the rest is shuffled for the exact
    join.  The bitmap has eight bits for each chosen key and 64 MB at most; with
    more keys it lets more rows through.  ``chosen`` is read twice and should be
    stored.
    """
    bitmaps = min(MOST_BITMAPS, chosen.count() * 8 // BITS + 1)
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(bitmaps * BITS))
    bucket, position = F.floor(place / BITS).alias("_bucket"), place % BITS
    asked = chosen.groupBy(bucket).agg(F.bitmap_construct_agg(position).alias("_asked"))
    near = table.withColumn("_bucket", bucket).join(F.broadcast(asked), "_bucket").where(bit_is_set("_asked", position))
    return near.drop("_bucket", "_asked").join(chosen, key)
