"""The incremental merge run continuously over arriving snapshot files.

Each micro-batch is one merge: its rows (of registered runs) are the delta
and its newest capture time is ``as_of``.  The batch id is part of the merge's
run id, and a batch whose merge already completed is skipped, so a restart
from the checkpoint that replays a batch changes nothing.  The class state
itself lives in the versioned table, so no streaming state store is needed.
Captures must land whole (one run per file or per atomically written
folder) so that disappearance is judged on complete captures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.functions.times import time_value
from slotwise.plans.incremental import MergeStore, require_completed, run_merge
from slotwise.sources.tables import SNAPSHOT_SCHEMA
from slotwise.streaming.files import MAX_FILE_AGE


def merge_stream(
    spark: SparkSession,
    landing: str,
    store: MergeStore,
    runs: DataFrame | Callable[[], DataFrame],
    profiles: DataFrame,
    checkpoint: str,
    available_now: bool = True,
    prefix: str = "silver_stream_",
) -> StreamingQuery:
    """Start merging snapshot Parquet files arriving in ``landing``.

    ``runs`` may be a function that reads the registered runs; it is called
    for every batch, so captures of runs registered later are merged too.  A
    batch whose merge fails stops the stream and is merged after a restart.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = f"{prefix}{batch_id:010d}"
        done = store.log().where((F.col("run_id") == run_id) & (F.col("status") == "completed")).limit(1).count()
        if done:
            return
        known = runs() if callable(runs) else runs
        delta = batch.join(known.select("run_id"), "run_id", "left_semi")
        as_of = time_value(batch, F.max("scraped_at"))
        if as_of is None:
            return
        require_completed(run_merge(store, delta, profiles, as_of, run_id))

    stream = spark.readStream.schema(SNAPSHOT_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(landing)
    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
