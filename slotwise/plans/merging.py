"""Merge jobs over a folder of tables.

Jobs that change state (``incremental_merge``, ``backfill_silver``,
``merge_log_entry``) work in a fresh folder below the session's shared folder
(``spark.checkpoint.dir``): the folder's class state is committed there as the
first version (by reference, not copied) and its merge log copied, then the
job publishes a new version and the result is read back from it.
``as_of`` defaults to the newest capture in the history, so the merge
consumes everything captured since the last completed merge.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import extract as X
from slotwise.operators import merge as M
from slotwise.plans import incremental as I
from slotwise.plans.tables import Tables, history_as_of, state_as_of
from slotwise.session import materialize, new_work_folder
from slotwise.sources.tables import SILVER, SILVER_SCHEMA, conform


def _store(spark: SparkSession, t: Tables, name: str) -> I.MergeStore:
    store = I.MergeStore(spark, new_work_folder(spark, name))
    store.seed(t.path(SILVER), t.log)
    return store


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return M.high_water_mark(Tables(spark, folder).log)


def read_delta(spark: SparkSession, folder: str, as_of: _dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, folder)
    as_of = as_of or history_as_of(t)
    return M.read_delta(t.snapshots, t.runs, M.high_water_mark_value(t.log), as_of)


def latest_per_class(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.latest_per_class(t.snapshots, t.profiles)


def flag_past(spark: SparkSession, folder: str, as_of: _dt.datetime | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return M.flag_past(t.silver, as_of or state_as_of(t))


def _preview(spark: SparkSession, folder: str, as_of, with_cancellation: bool) -> DataFrame:
    t = Tables(spark, folder)
    as_of = as_of or history_as_of(t)
    delta = M.read_delta(t.snapshots, t.runs, M.high_water_mark_value(t.log), as_of, upper_bound=True)
    latest = materialize(M.newest_delta_per_class(delta, t.profiles))
    state = conform(t.silver, SILVER_SCHEMA)
    return M.merge_plan(state, latest, as_of, with_cancellation=with_cancellation)


def upsert_classes(spark: SparkSession, folder: str, as_of: _dt.datetime | None = None) -> DataFrame:
    return M.upsert_actions(_preview(spark, folder, as_of, with_cancellation=False))


def mark_cancelled(spark: SparkSession, folder: str, as_of: _dt.datetime | None = None) -> DataFrame:
    return M.cancellations(_preview(spark, folder, as_of, with_cancellation=True))


def incremental_merge(spark: SparkSession, folder: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Run one merge at ``as_of`` and return the published class state."""
    t = Tables(spark, folder)
    store = _store(spark, t, "incremental-merge")
    I.require_completed(I.run_incremental(store, t.snapshots, t.runs, t.profiles, as_of or history_as_of(t)))
    return store.state()


def merge_log_entry(spark: SparkSession, folder: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Run one merge at ``as_of`` and return its log row."""
    t = Tables(spark, folder)
    store = _store(spark, t, "merge-log-entry")
    row = I.run_incremental(store, t.snapshots, t.runs, t.profiles, as_of or history_as_of(t))
    return row.drop("id")


def backfill_silver(spark: SparkSession, folder: str, as_of: _dt.datetime | None = None, chunk_days: int | None = 7) -> DataFrame:
    """Replay the whole history onto the stored state and return the result."""
    t = Tables(spark, folder)
    store = _store(spark, t, "backfill")
    I.require_completed(I.run_backfill(store, t.snapshots, t.runs, t.profiles, as_of or history_as_of(t), chunk_days))
    return store.state()


def latest_schedule(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.latest_schedule(t.snapshots, t.runs)


def latest_runs(spark: SparkSession, folder: str) -> DataFrame:
    return M.latest_runs(Tables(spark, folder).runs)


def last_non_null_per_key(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return M.last_non_null_per_key(t.snapshots, t.profiles)


def cap_items(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return X.cap_items(Tables(spark, folder).snapshots, n)



# Reference SQL (DuckDB, tables registered as views under their names).
_HISTORY_AS_OF = "(SELECT max(scraped_at) FROM snapshots)"
_STATE_AS_OF = "(SELECT max(last_scraped_at) FROM silver_classes)"
_MARK = "(SELECT max(completed_at) FROM merge_log WHERE status = 'completed')"

HIGH_WATER_MARK_SQL = f"SELECT {_MARK} AS mark"

READ_DELTA_SQL = f"""
SELECT s.*, r.started_at AS run_started_at, r.git_sha
FROM snapshots s JOIN scrape_runs r USING (run_id)
WHERE s.scraped_at > coalesce({_MARK}, {_HISTORY_AS_OF} - INTERVAL 24 HOUR)
"""

FLAG_PAST_SQL = f"SELECT class_id, coalesce(start_ts < {_STATE_AS_OF}, false) AS is_past FROM silver_classes"

LATEST_RUNS_SQL = """
SELECT source, run_id, started_at, git_sha FROM scrape_runs
QUALIFY row_number() OVER (PARTITION BY source ORDER BY started_at DESC, run_id) = 1
"""

LATEST_SCHEDULE_SQL = """
SELECT s.source, s.item_uid, s.start_ts, s.id, s.run_id, s.class_name, s.capacity, s.spots_available,
       s.status, s.scraped_at, r.started_at AS run_started_at
FROM snapshots s JOIN scrape_runs r USING (run_id)
QUALIFY row_number() OVER (PARTITION BY s.source, s.item_uid, s.start_ts ORDER BY r.started_at DESC, s.id) = 1
"""

CAP_ITEMS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY id) AS rn FROM snapshots) WHERE rn <= 100
"""
