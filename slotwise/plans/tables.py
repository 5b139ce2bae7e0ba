"""Loading a folder of tables and deriving default reference times from it."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.times import time_value
from slotwise.sources.tables import (
    MERGE_LOG,
    PROFILES,
    SCHEDULE_PAGES,
    SCRAPE_RUNS,
    SILVER,
    SNAPSHOT_FILES,
    SNAPSHOTS,
    STUDIO_PAGES,
    read_table,
)


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has cores.

    A table stored as one small file (one row group) is read by one task, so
    every per-row parse before the first shuffle would run on one core.  Such
    a scan is redistributed; a large table already splits into many file
    partitions and is returned unchanged, so no shuffle is added at scale.
    Filters and column pruning still reach the scan below the redistribution.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:  # sessions without the RDD API keep the scan as it is
        return df
    return df.repartition(cores) if partitions < cores else df


@dataclass
class Tables:
    """Lazy handles on the tables of one folder (nothing is read until used)."""

    spark: SparkSession
    folder: str

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def snapshots(self) -> DataFrame:
        return spread(self._t(SNAPSHOTS))

    @property
    def runs(self) -> DataFrame:
        return self._t(SCRAPE_RUNS)

    @property
    def silver(self) -> DataFrame:
        return self._t(SILVER)

    @property
    def log(self) -> DataFrame:
        return self._t(MERGE_LOG)

    @property
    def profiles(self) -> DataFrame:
        return self._t(PROFILES)

    @property
    def files(self) -> DataFrame:
        return spread(self._t(SNAPSHOT_FILES))

    @property
    def pages(self) -> DataFrame:
        return spread(self._t(SCHEDULE_PAGES))

    @property
    def studio_pages(self) -> DataFrame:
        return spread(self._t(STUDIO_PAGES))

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"


def newest(df: DataFrame, column: str) -> _dt.datetime | None:
    """The greatest value of a timestamp column (one small aggregate)."""
    return time_value(df, F.max(column))


def state_as_of(tables: Tables) -> _dt.datetime:
    """Reference time for reports on the class state: its newest capture."""
    return newest(tables.silver, "last_scraped_at")


def history_as_of(tables: Tables) -> _dt.datetime:
    """Reference time for jobs over the history: its newest capture."""
    return newest(tables.snapshots, "scraped_at")
