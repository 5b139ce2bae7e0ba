"""Alerts on full classes that open again, over arriving snapshots.

Each micro-batch adds its new snapshot ids to the observation table; alerts
are read from the whole table, so late rows and the split into batches cannot
change them, and a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotwise.operators import history as H
from slotwise.plans.observations import ObservationStore
from slotwise.plans.tables import Tables
from slotwise.session import new_work_folder
from slotwise.sources.tables import SNAPSHOT_SCHEMA, SNAPSHOTS
from slotwise.streaming.files import MAX_FILE_AGE


def observe_stream(spark: SparkSession, landing: str, store: ObservationStore, profiles: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start adding snapshots of Parquet files arriving at ``landing`` to ``store``."""
    stream = spark.readStream.schema(SNAPSHOT_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(landing)
    writer = stream.writeStream.foreachBatch(lambda batch, _: store.load(batch, profiles))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def reopened_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's snapshots and return all alerts."""
    t = Tables(spark, folder)
    work = new_work_folder(spark, "alerts")
    # A pattern, because the stored table may be one file or a folder of them.
    landing = t.path(SNAPSHOTS).removesuffix("t") + "[t]"
    store = ObservationStore(spark, work)
    observe_stream(spark, landing, store, t.profiles, f"{work}/checkpoint").awaitTermination()
    return H.reopened_spots(store.observations())
