"""The recurring merge job and the historical backfill.

The class state lies in parts by source and start month.  A merge finds out on
narrow columns which parts it changes and rewrites those alone; a backfill
replaces all.  Both append one row to the merge log.

Which snapshots were merged is kept as bitmaps of their ids, so a merge takes
whatever is not merged yet, however late it arrived.  A merge that dies half-way
may take the same rows again; merging them twice changes nothing.
"""

from __future__ import annotations

import datetime as _dt
import traceback
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.times import time_value, utc
from slotwise.operators import merge as M
from slotwise.operators import normalize as N
from slotwise.operators.bitmaps import fetch_rows
from slotwise.profiles import with_profile
from slotwise.session import materialize
from slotwise.sources.known_ids import KnownIds
from slotwise.sources.parts import PartedTable, month_part, source_parts
from slotwise.sources.tables import (
    MERGE_LOG,
    MERGE_LOG_SCHEMA,
    SILVER,
    SILVER_SCHEMA,
    TableStore,
    append_table,
    conform,
    read_appendable,
)

Clock = Callable[[], _dt.datetime]
COUNTERS = ["records_processed", "records_inserted", "records_updated", "records_cancelled"]


def wall_clock() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def default_run_id(as_of: _dt.datetime | str, prefix: str = "silver_agg_") -> str:
    return prefix + utc(as_of).strftime("%Y%m%d_%H%M%S")


MERGED = "merged_snapshots"


class MergeStore:
    """Class state, merge log and the ids merged so far below one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = TableStore(spark, root)
        self.classes = PartedTable(spark, f"{root.rstrip('/')}/{SILVER}", SILVER_SCHEMA, month_part(F.col("source"), F.col("start_ts")), ["source", "start_ts"])
        self.log_path = f"{root.rstrip('/')}/{MERGE_LOG}"
        self.merged = KnownIds(spark, f"{root.rstrip('/')}/{MERGED}")

    def state(self) -> DataFrame:
        return self.classes.read()

    def log(self) -> DataFrame:
        return read_appendable(self.spark, self.log_path, MERGE_LOG_SCHEMA)

    def seed(self, state_path: str | None = None, log: DataFrame | None = None) -> None:
        """Start from existing state files and log rows (no copy of the state)."""
        if state_path is not None:
            self.classes.seed(state_path)
        if log is not None:
            append_table(conform(log, MERGE_LOG_SCHEMA).coalesce(1), self.log_path)

    def append_log(self, row: dict) -> DataFrame:
        log = self.log()
        next_id = log.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
        entry = self.spark.createDataFrame([{**row, "id": next_id}], MERGE_LOG_SCHEMA)
        append_table(entry.coalesce(1), self.log_path)
        return entry

    def log_completed(self, run_id: str, started: _dt.datetime, counters: dict) -> DataFrame:
        return self.append_log(_log_row(run_id, started, wall_clock(), counters, "completed", None))


def _log_row(run_id, started, completed, counters, status, error) -> dict:
    return {
        "run_id": run_id, "source": "all", "started_at": utc(started), "completed_at": utc(completed),
        **{name: counters.get(name, 0) for name in COUNTERS},
        "status": status, "error_message": error,
    }


def merge_delta(
    store: MergeStore,
    snapshots: DataFrame,
    runs: DataFrame,
    as_of: _dt.datetime | str,
) -> DataFrame:
    """The rows one merge at ``as_of`` consumes: of registered runs, captured by
    then, and not merged yet.

    The first merge takes all present rows up to the progress mark (else up to
    24 hours before ``as_of``) for merged, since the stored state covers them.
    """
    if not store.merged.exist():
        mark = M.high_water_mark_value(store.log())
        covered = M.ts_lit(mark) if mark is not None else M.ts_lit(as_of) - F.expr("INTERVAL 24 HOURS")
        store.merged.add(snapshots.where(F.col("scraped_at") <= covered), "before")
    open_rows = store.merged.missing_from(snapshots.where(F.col("scraped_at") <= M.ts_lit(as_of)))
    return open_rows.join(runs.select("run_id"), "run_id", "left_semi").select(*M.SNAPSHOT_COLUMNS)


def _merge_state(store: MergeStore, latest: DataFrame, as_of: _dt.datetime | str) -> dict:
    """Merge one row per class into the parts of the state that change; returns
    the counters."""
    near = store.classes.read(source_parts(store.classes, latest))
    plan = M.merge_plan(near, latest, as_of)
    changed = F.col("action").isin(M.INSERTED, M.UPDATED, M.CANCELLED)
    before = F.when(F.col("action") != M.INSERTED, month_part(F.col("source"), F.col("stored_start")))
    after = month_part(F.col("source"), F.col("start_ts"))
    outcomes = plan.groupBy(F.when(changed, before).alias("before"), F.when(changed, after).alias("after")).agg(*M.merge_counters()).collect()
    parts = {part for r in outcomes for part in (r["before"], r["after"]) if part is not None}
    if parts:
        merged = M.merge_plan(store.classes.read(parts), latest, as_of, known=near)
        store.classes.replace(merged.select(*M.SILVER_COLUMNS), parts)
    return {name: sum(r[name] for r in outcomes) for name in COUNTERS}


def run_merge(
    store: MergeStore,
    delta: DataFrame,
    profiles: DataFrame,
    as_of: _dt.datetime | str,
    run_id: str,
    clock: Clock = wall_clock,
    year: int | None = None,
) -> DataFrame:
    """Merge the given delta rows into the state and log the run; returns the log row.

    An empty delta publishes nothing and logs zeros.  A failure logs status
    ``failed`` with zero counters and leaves the current state version as it
    was, because a version is only visible once committed.
    """
    started = clock()
    counters: dict = {}
    status, error = "completed", None
    latest = None
    try:
        latest = M.newest_delta_per_class(delta, profiles, year).persist(StorageLevel.MEMORY_AND_DISK)
        if latest.count() > 0:
            counters = _merge_state(store, latest, as_of)
            if store.merged.exist():
                store.merged.add(delta, run_id)
    except Exception as exc:
        status, counters = "failed", {}
        error = "".join(traceback.format_exception_only(type(exc), exc)).strip()
    finally:
        if latest is not None:
            latest.unpersist()
    return store.append_log(_log_row(run_id, started, clock(), counters, status, error))


def require_completed(entry: DataFrame) -> DataFrame:
    """The log entry of a merge; raises if the merge failed."""
    row = entry.select("status", "error_message").first()
    if row["status"] == "failed":
        raise RuntimeError(f"merge failed: {row['error_message']}")
    return entry


def run_incremental(
    store: MergeStore,
    snapshots: DataFrame,
    runs: DataFrame,
    profiles: DataFrame,
    as_of: _dt.datetime | str,
    run_id: str | None = None,
    clock: Clock = wall_clock,
    year: int | None = None,
) -> DataFrame:
    """Merge the snapshots not merged yet (captured up to ``as_of``)."""
    run_id = run_id or default_run_id(as_of)
    try:
        delta = merge_delta(store, snapshots, runs, as_of)
    except Exception as exc:
        error = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        now = clock()
        return store.append_log(_log_row(run_id, now, clock(), {}, "failed", error))
    return run_merge(store, delta, profiles, as_of, run_id, clock, year)


def backfill_plan(
    state: DataFrame,
    snapshots: DataFrame,
    runs: DataFrame,
    profiles: DataFrame,
    as_of: _dt.datetime | str,
    chunk_days: int | None = 7,
    year: int | None = None,
) -> DataFrame:
    """The state after replaying the whole history in ``chunk_days`` chunks.

    Chunks are half-open intervals from the earliest capture, applied in time
    order.  Per class and chunk the newest row applies when the class is new,
    or when it is newer than the state's last capture and the state is not
    past; applying re-flags ``is_past`` at ``as_of``.  The replay is therefore
    closed-form per class: among the chunk rows that pass the recency test,
    the final one applied is the first whose class has started by ``as_of``,
    else the last.  That is one aggregation per class, no driver loop.
    Nothing is cancelled.

    The rows to apply are chosen on ids and times alone; the wide columns are
    read for these rows only.
    """
    now = M.ts_lit(as_of)
    rows = snapshots.select(*M.SNAPSHOT_COLUMNS).join(runs.select("run_id"), "run_id", "left_semi")
    if chunk_days is None:
        chunk = F.lit(0)
    else:
        first = time_value(rows, F.min("scraped_at"))
        seconds = F.unix_micros("scraped_at") - F.unix_micros(M.ts_lit(first))
        chunk = F.floor(seconds / F.lit(chunk_days * 86_400 * 1_000_000)).cast("long")
    df = N.with_class_id(N.with_raw(with_profile(rows, profiles))).withColumn("chunk", chunk)
    df = N.with_enrichment(df, year, counts=False)
    past = F.coalesce(F.col("start_ts") < now, F.lit(False))
    # One shuffle on class_id serves both windows and the look at the state.
    narrow = df.select("class_id", "chunk", "id", "scraped_at", past.alias("row_past")).repartition("class_id")
    chunks = M.latest_per_key(narrow, ["class_id", "chunk"], M.newest_first())

    s = state.select(*M.SILVER_COLUMNS)
    gate = s.select("class_id", F.col("last_scraped_at").alias("s_last"), F.coalesce("is_past", F.lit(False)).alias("s_past"))
    eligible = chunks.join(gate, "class_id", "left").where(
        F.col("s_last").isNull() | (~F.col("s_past") & (F.col("scraped_at") > F.col("s_last")))
    )
    # Rank chunk rows so that the first past row, else the last row, comes first.
    w = Window.partitionBy("class_id").orderBy(
        F.col("row_past").desc(),
        F.when(F.col("row_past"), F.col("chunk")).otherwise(-F.col("chunk")).asc(),
    )
    final = materialize(eligible.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("class_id", "id", "row_past"))
    # Copies of a chosen row share its id.
    wide = fetch_rows(snapshots.select(*M.SNAPSHOT_COLUMNS), final).dropDuplicates(["id"])
    final = N.drop_work(N.with_enrichment(N.with_raw(with_profile(wide, profiles)), year))

    d = final.select(
        "class_id", F.col("source").alias("d_source"), *[F.col(c).alias(f"d_{c}") for c in M.PAYLOAD],
        F.col("scraped_at").alias("d_scraped_at"), F.col("run_id").alias("d_run_id"), F.col("id").alias("d_id"),
        F.col("raw").alias("d_raw"), F.col("row_past").alias("d_past"), F.lit(True).alias("applied"),
    )
    joined = s.withColumn("in_state", F.lit(True)).join(d, "class_id", "full_outer")
    applied = F.coalesce(F.col("applied"), F.lit(False))
    new = ~F.coalesce(F.col("in_state"), F.lit(False))

    def pick(name: str, delta_col: str):
        return F.when(applied, F.col(delta_col)).otherwise(F.col(name)).alias(name)

    return joined.select(
        "class_id", pick("source", "d_source"), *[pick(c, f"d_{c}") for c in M.PAYLOAD],
        F.when(new, now).otherwise(F.col("first_seen_at")).alias("first_seen_at"),
        F.when(applied, now).otherwise(F.col("last_updated_at")).alias("last_updated_at"),
        pick("last_scraped_at", "d_scraped_at"),
        F.when(new, F.lit(False)).otherwise(F.col("is_cancelled")).alias("is_cancelled"),
        pick("is_past", "d_past"),
        pick("source_run_id", "d_run_id"), pick("source_snapshot_id", "d_id"), pick("raw_data", "d_raw"),
        F.when(new, F.lit(M.INSERTED)).when(applied, F.lit(M.UPDATED)).otherwise(F.lit(M.UNTOUCHED)).alias("action"),
    )


def run_backfill(
    store: MergeStore,
    snapshots: DataFrame,
    runs: DataFrame,
    profiles: DataFrame,
    as_of: _dt.datetime | str,
    chunk_days: int | None = 7,
    run_id: str | None = None,
    clock: Clock = wall_clock,
) -> DataFrame:
    """Publish the backfilled state as a new version and log one row."""
    run_id = run_id or default_run_id(as_of, "silver_backfill_")
    started = clock()
    counters: dict = {}
    status, error = "completed", None
    try:
        plan = backfill_plan(store.state(), snapshots, runs, profiles, as_of, chunk_days)
        observation = Observation(f"backfill_{run_id}")
        a = F.col("action")
        observed = plan.observe(
            observation,
            F.count_if(a.isin(M.INSERTED, M.UPDATED)).alias("records_processed"),
            F.count_if(a == M.INSERTED).alias("records_inserted"),
            F.count_if(a == M.UPDATED).alias("records_updated"),
            F.lit(0).cast("long").alias("records_cancelled"),
        )
        store.classes.replace(observed.select(*M.SILVER_COLUMNS))
        counters = dict(observation.get)
    except Exception as exc:
        status, counters = "failed", {}
        error = "".join(traceback.format_exception_only(type(exc), exc)).strip()
    return store.append_log(_log_row(run_id, started, clock(), counters, status, error))
