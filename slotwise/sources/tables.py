"""Reading the stored tables and publishing new versions of mutable ones.

Parquet has no ``MERGE`` and a job cannot overwrite the folder it reads, so a
mutable table (the class state, the snapshot history after a purge) is a list
of immutable version folders plus an append-only commit list.  A version
becomes visible only when its commit row is appended, after its data is fully
written; a job that dies half-way leaves an uncommitted folder that readers
never see.  One writer per table is assumed.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOTS = "snapshots"
SCRAPE_RUNS = "scrape_runs"
SILVER = "silver_classes"
MERGE_LOG = "merge_log"
PROFILES = "studio_profiles"
SNAPSHOT_FILES = "snapshot_files"
SCHEDULE_PAGES = "schedule_pages"
STUDIO_PAGES = "studio_pages"

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("item_uid", T.StringType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("instructor", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("spots_available", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("raw", T.StringType()),
])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("git_sha", T.StringType()),
])

SILVER_SCHEMA = T.StructType([
    T.StructField("class_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("instructor", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("end_ts", T.TimestampType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("spots_available", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("first_seen_at", T.TimestampType()),
    T.StructField("last_updated_at", T.TimestampType()),
    T.StructField("last_scraped_at", T.TimestampType()),
    T.StructField("is_cancelled", T.BooleanType()),
    T.StructField("is_past", T.BooleanType()),
    T.StructField("source_run_id", T.StringType()),
    T.StructField("source_snapshot_id", T.LongType()),
    T.StructField("raw_data", T.StringType()),
])

MERGE_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("records_inserted", T.LongType()),
    T.StructField("records_updated", T.LongType()),
    T.StructField("records_cancelled", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder holding ``<name>.parquet`` datasets."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types (missing: null)."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields
    ])


class TableStore:
    """Versioned Parquet tables below one root folder.

    ``<root>/<name>/v<version>-<unique>/`` holds a version's data and
    ``<root>/<name>/_commits/`` the append-only commit rows
    ``(version, path, committed_at)``; the newest committed row wins.  A
    version may also point at existing data (``seed``), so a table can start
    from files produced elsewhere without copying them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits_path(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def commits(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commits_path(name))
        except AnalysisException as exc:  # a table with no commit yet has no commit folder
            if path_is_missing(exc):
                return None
            raise

    def latest(self, name: str) -> tuple[int, str] | None:
        commits = self.commits(name)
        if commits is None:
            return None
        row = commits.orderBy(F.col("version").desc()).select("version", "path").first()
        return (row["version"], row["path"]) if row else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        latest = self.latest(name)
        if latest is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed version")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(latest[1])

    def _commit(self, name: str, version: int, path: str) -> None:
        row = [(version, path, _dt.datetime.now(_dt.timezone.utc))]
        self.spark.createDataFrame(row, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._commits_path(name))

    def seed(self, name: str, path: str) -> int:
        """Commit existing data at ``path`` as the next version of ``name``."""
        latest = self.latest(name)
        version = 0 if latest is None else latest[0] + 1
        self._commit(name, version, path)
        return version

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None, version: int | None = None) -> int:
        """Write ``df`` as the next (or the given) version, then commit it.

        Each attempt writes a new, uniquely named folder and never replaces
        existing files; a failed write leaves the previous version current and
        its partial folder unreferenced.
        """
        if version is None:
            latest = self.latest(name)
            version = 0 if latest is None else latest[0] + 1
        path = f"{self.root}/{name}/v{version:08d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._commit(name, version, path)
        return version

    def ensure(self, name: str, schema: T.StructType) -> None:
        """Create an empty committed version if the table has none."""
        if not self.exists(name):
            self.publish(name, self.spark.createDataFrame([], schema))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to an append-only Parquet dataset (one atomic job commit)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def path_is_missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def was_created(spark: SparkSession, path: str) -> bool:
    """Whether anything was ever written to ``path``, on any file system."""
    try:
        spark.read.schema("x int").parquet(path)
    except AnalysisException as exc:
        if path_is_missing(exc):
            return False
        raise
    return True


def read_appendable(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An append-only dataset, empty when nothing was appended yet."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as exc:
        if path_is_missing(exc):
            return spark.createDataFrame([], schema)
        raise


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "id",
    lower_bound: int = 0,
    upper_bound: int = 1 << 40,
    num_partitions: int = 64,
    properties: dict | None = None,
) -> DataFrame:
    """A relational table read in ``num_partitions`` parallel range queries on
    a numeric column (the snapshot ``id`` by default)."""
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties or {},
    )


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000, properties: dict | None = None) -> None:
    """Batched insert of a DataFrame into a relational table, one connection per task."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties or {})
