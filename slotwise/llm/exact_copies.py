"""Exact copies by content sort, in DataFrame operations alone.

Sampled splitters deal the normalised texts out by ranges, each range is
sorted (spilling to disk where it must), so that equal texts lie next to each
other, and neighbours are compared in full.  Splitters are the first characters
and a hash of a text, which keeps the sample on the driver small.

A text with very many copies would fill one range.  Such texts are found first
by counting digests: one that more than a thousandth of all rows share (so at
most 1000 of them) is told apart by its SHA-256 instead, and its rows are
spread over all ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.common import lower_ascii, unused_name

HEAVY_SHARE = 0.001
HEAVY_ROWS = 500


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", marks: str = "copy", heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """``docs`` with a struct column ``marks``: ``keep_id`` (largest id among
    the equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical after lower-casing A-Z.  Defined
    cases: a null text equals the empty one; of rows that repeat id and text,
    one is kept; a null id counts as the smallest; an empty table gives an
    empty result.  Other columns pass through, whatever their names.
    """
    key, start, mix, digest, spread, heavy = (unused_name(docs, x) for x in ("key", "start", "mix", "digest", "spread", "heavy"))
    texts = docs.withColumn(key, lower_ascii(F.coalesce(text_column, F.lit("")))).withColumn(digest, F.sha2(key, 256))

    counts = texts.groupBy(digest).agg(F.max(id_column).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    least = max(heavy_rows, int(docs.count() * HEAVY_SHARE))
    many = counts.filter(F.col("group_size") > least).select(digest, F.struct("keep_id", "group_size").alias(heavy))

    is_heavy = F.col(heavy).isNotNull()
    rows = texts.join(F.broadcast(many), digest, "left").withColumns({
        spread: F.when(is_heavy, F.pmod(F.xxhash64(id_column), F.lit(1 << 20))).otherwise(-1),
        key: F.when(is_heavy, F.col(digest)).otherwise(F.col(key)),
    }).withColumns({start: F.substring(key, 1, 32), mix: F.xxhash64(key)})
    equal = Window.partitionBy(start, mix, key, spread).orderBy(F.col(id_column).desc_nulls_last())
    group = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    keep_id = F.when(is_heavy, F.col(heavy)["keep_id"]).otherwise(F.first(id_column).over(group))
    size = F.when(is_heavy, F.col(heavy)["group_size"]).otherwise(F.count(F.lit(1)).over(group))
    first = F.row_number().over(equal) == 1
    marked = rows.repartitionByRange(start, mix, spread).withColumn(marks, F.struct(
        keep_id.alias("keep_id"), size.alias("group_size"),
        (F.col(id_column).eqNullSafe(keep_id) & first).alias("kept"), F.col(digest).alias("text_sha256"),
    ))
    return marked.select(*docs.columns, marks)


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each distinct text, with the columns of ``docs``."""
    marks = unused_name(docs, "copy")
    return mark_copies(docs, id_column, text_column, marks).filter(F.col(marks)["kept"]).select(*docs.columns)
