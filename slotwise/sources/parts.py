"""A mutable table that is rewritten part by part.

Each row belongs to one part, named by a column expression over the row itself
(such as its source and month).  Replacing parts writes their rows to a new
folder and then appends one commit that names the folder of every part, so a
change costs what its parts hold, not what the table holds.  Readers follow the
newest commit; a job that dies before its commit leaves no trace.  One writer
per table is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.sources.tables import append_table, conform, read_appendable

PART = "part"
WHOLE = "*"
_COMMITS = T.StructType([T.StructField("version", T.LongType()), T.StructField(PART, T.StringType()), T.StructField("path", T.StringType())])


class PartedTable:
    """Rows of ``schema`` below ``folder``, in the parts that ``part`` names and
    sorted by ``order`` within each file."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, part: Column, order: Iterable[str] = ()):
        self.spark, self.folder, self.schema, self.part, self.order = spark, folder.rstrip("/"), schema, part, list(order)

    def _newest(self) -> tuple[int, dict[str, str]]:
        commits = read_appendable(self.spark, f"{self.folder}/_commits", _COMMITS)
        rows = commits.join(commits.agg(F.max("version").alias("version")), "version").collect()
        return (rows[0]["version"] if rows else -1), {r[PART]: r["path"] for r in rows if r[PART] is not None}

    def version(self) -> int:
        """Number of the newest commit; -1 before the first."""
        return self._newest()[0]

    def parts(self) -> dict[str, str]:
        """The folder of each part that holds rows."""
        return self._newest()[1]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The rows of the given parts, by default of all."""
        stored = self.parts()
        paths = [path for part, path in stored.items() if parts is None or part == WHOLE or part in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return conform(self.spark.read.schema(self.schema).parquet(*paths), self.schema)

    def seed(self, path: str) -> int:
        """Start from existing files, by reference.  They count as one part that
        every read includes, until the first replacement deals it out."""
        return self._commit({WHOLE: path})

    def replace(self, rows: DataFrame, parts: Iterable[str] | None = None) -> int:
        """Put ``rows`` in the place of what ``read(parts)`` returns."""
        target = f"{self.folder}/{uuid.uuid4().hex[:12]}"
        rows.withColumn(PART, self.part).hint("rebalance", PART).sortWithinPartitions(PART, *self.order).write.partitionBy(PART).parquet(target)
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(PART, T.StringType())])).parquet(target)
        kept = {part: path for part, path in self.parts().items() if parts is not None and part != WHOLE and part not in parts}
        return self._commit(kept | {r[PART]: f"{target}/{PART}={r[PART]}" for r in written.select(PART).distinct().collect()})

    def _commit(self, parts: dict[str, str]) -> int:
        version = self.version() + 1
        rows = [(version, part, path) for part, path in parts.items()] or [(version, None, None)]
        append_table(self.spark.createDataFrame(rows, _COMMITS).coalesce(1), f"{self.folder}/_commits")
        return version


def safe_name(column: Column) -> Column:
    """Text that may stand in a folder name; null becomes ``none``."""
    return F.coalesce(F.regexp_replace(column, "[^A-Za-z0-9_-]", "_"), F.lit("none"))


def month_part(source: Column, time: Column) -> Column:
    """A part for each source and month; the source is what stands before the last dot.

    Months are those of UTC, so that the session's time zone never moves a row.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    return F.concat_ws(".", safe_name(source), F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none")))


def source_parts(table: PartedTable, rows: DataFrame) -> list[str]:
    """The monthly parts of a table that hold the sources of ``rows``."""
    sources = {r[0] for r in rows.select(safe_name(F.col("source"))).distinct().collect()}
    return [part for part in table.parts() if part.rpartition(".")[0] in sources]
