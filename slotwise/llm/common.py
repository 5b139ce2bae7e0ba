"""Helpers shared by the text jobs."""

from __future__ import annotations

import sys
import types
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.session import new_work_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
LOWER_TABLE = {ord(a): b for a, b in zip(UPPER, LOWER)}


def lower_ascii(column: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(column, UPPER, LOWER)


def lower_ascii_text(text: str) -> str:
    """Lower-case A-Z and nothing else (``str.lower`` also changes É or İ)."""
    return text.lower() if text.isascii() else text.translate(LOWER_TABLE)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back.

    Every later read sees the same rows whatever happens to the executors
    that computed them.
    """
    path = new_work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """A join that never gathers a side on the driver.  Spark broadcasts tables
    that look small; in jobs of many joins these add up in the driver's memory
    and grow with the input."""
    return left.join(right.hint("merge"), on, how)


def unused_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    return stem if stem not in taken else f"{stem}_{uuid.uuid4().hex[:8]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def worker_state() -> dict:
    """A dictionary that lives as long as the Python worker process.

    Shipped code is rebuilt for each task; what it keeps here (loaded
    vocabularies, caches) serves all tasks of the worker.
    """
    return sys.modules.setdefault("_slotwise_worker", types.ModuleType("_slotwise_worker")).__dict__
