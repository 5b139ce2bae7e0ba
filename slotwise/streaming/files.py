"""Capture files loaded as they arrive in a landing folder.

A file stream (``readStream`` text, one row per whole file) feeds each
micro-batch to the same loader as the batch job.  The stream's checkpoint
records which files were processed; the loader's run-id check makes a
replayed batch harmless, so a restart neither loses nor repeats a file.
All items of one file are in one row, hence in one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.plans.ingest import load_files
from slotwise.sources.files import relative_path
from slotwise.sources.sinks import HistoryStore


# Files older than this relative to the newest file seen would be skipped by
# the file source; replayed captures keep old modification times, so the
# window is made wide enough that no file is ever dropped.
MAX_FILE_AGE = "36500d"


def read_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving files below ``landing`` as ``(path, modified_at, body)``."""
    reader = (
        spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(landing)
    return df.select(
        relative_path(F.col("_metadata.file_path"), landing.rstrip("/")).alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )


def ingest_files_stream(
    spark: SparkSession,
    landing: str,
    history_root: str,
    checkpoint: str,
    profiles: DataFrame,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start loading files from ``landing`` into the history at ``history_root``."""
    store = HistoryStore(spark, history_root)
    store.ensure()

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_files(store, batch, profiles)

    writer = read_file_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(load_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
