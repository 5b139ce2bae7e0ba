"""Incremental merge of the snapshot history into one row per class.

The merge is a single set-based plan: the newest delta row per class is
joined to the stored state once, and every row's outcome (inserted, updated,
frozen, cancelled, untouched) is a column of that join.  The planner picks the
join: a small delta is broadcast and the large state is not shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.times import EPOCH, time_value, utc
from slotwise.operators import normalize as N
from slotwise.operators.bitmaps import fetch_rows
from slotwise.profiles import with_profile
from slotwise.session import materialize

PAYLOAD = ["class_name", "instructor", "location", "start_ts", "end_ts", "capacity", "spots_available", "status", "url"]
SILVER_COLUMNS = [
    "class_id", "source", *PAYLOAD, "first_seen_at", "last_updated_at", "last_scraped_at",
    "is_cancelled", "is_past", "source_run_id", "source_snapshot_id", "raw_data",
]
SNAPSHOT_COLUMNS = [
    "id", "run_id", "source", "item_uid", *PAYLOAD, "scraped_at", "raw",
]

INSERTED, UPDATED, FROZEN, CANCELLED, UNTOUCHED = "inserted", "updated", "frozen", "cancelled", "untouched"


def ts_lit(value: _dt.datetime | str | None) -> Column:
    """A timestamp literal from a datetime or ISO text (UTC unless it names a zone)."""
    if value is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit((utc(value) - EPOCH) // _dt.timedelta(microseconds=1)).cast("bigint"))


def high_water_mark(log: DataFrame) -> DataFrame:
    """One row, ``mark``: when the last completed merge finished (null if none)."""
    return log.where(F.col("status") == "completed").agg(F.max("completed_at").alias("mark"))


def high_water_mark_value(log: DataFrame) -> _dt.datetime | None:
    """The mark as a driver-side value, used as a literal so it reaches the scan."""
    return time_value(high_water_mark(log), F.max("mark"))


def read_delta(
    snapshots: DataFrame,
    runs: DataFrame,
    since: _dt.datetime | None,
    as_of: _dt.datetime | str,
    upper_bound: bool = False,
) -> DataFrame:
    """Snapshots captured after ``since`` (else the 24 hours before ``as_of``),
    joined to their run for ``run_started_at`` and ``git_sha``.

    Rows whose run is not registered are dropped; with ``upper_bound`` rows
    captured after ``as_of`` are left out as well.  The bounds are literals,
    so Parquet statistics and capture-date partitions prune the scan.
    """
    lower = ts_lit(since) if since is not None else ts_lit(as_of) - F.expr("INTERVAL 24 HOURS")
    cond = F.col("scraped_at") > lower
    if "capture_date" in snapshots.columns:
        # Histories partitioned by capture date prune whole folders on this.
        cond = cond & (F.col("capture_date") >= F.to_date(lower))
    if upper_bound:
        cond = cond & (F.col("scraped_at") <= ts_lit(as_of))
    run_cols = runs.select("run_id", F.col("started_at").alias("run_started_at"), "git_sha")
    return snapshots.where(cond).join(run_cols, "run_id", "inner").select(*SNAPSHOT_COLUMNS, "run_started_at", "git_sha")


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The whole first row per key under ``order`` (null keys form one group).

    ``row_number() == 1`` lets Spark plan a per-partition group limit before
    the shuffle, so at most one row per key and map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_first() -> list[Column]:
    """Greatest capture time first, then the lowest id."""
    return [F.col("scraped_at").desc(), F.col("id").asc()]


def newest_rows(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """The whole newest row of each class, with its ``class_id``.

    The rows are chosen on ids and times alone, so that no task sorts the item
    texts; the wide columns are read for the chosen rows only.  Copies of a row
    share its id and count once.
    """
    df = N.with_class_id(N.with_raw(with_profile(snapshots, profiles))).select("class_id", "id", "scraped_at")
    chosen = materialize(latest_per_key(df, ["class_id"], newest_first()).select("class_id", "id"))
    return fetch_rows(snapshots, chosen).dropDuplicates(["id"]).select("class_id", *snapshots.columns)


def latest_per_class(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """The newest observation of every class, its columns unchanged."""
    cols = ["id", "run_id", "source", "class_name", "instructor", "location", "start_ts", "end_ts",
            "capacity", "spots_available", "status", "scraped_at", "raw"]
    return newest_rows(snapshots.select(*cols), profiles)


def newest_delta_per_class(delta: DataFrame, profiles: DataFrame, year: int | None = None) -> DataFrame:
    """Newest delta row per class, then enriched (times and counts)."""
    newest = newest_rows(delta.select(*SNAPSHOT_COLUMNS), profiles)
    enriched = N.with_enrichment(N.with_raw(with_profile(newest, profiles)), year)
    return N.drop_work(enriched).drop("profile")


def flag_past(silver: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """``class_id, is_past`` with ``is_past = start_ts < as_of`` (null start: false)."""
    return silver.select("class_id", F.coalesce(F.col("start_ts") < ts_lit(as_of), F.lit(False)).alias("is_past"))


def _is_true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def merge_plan(
    state: DataFrame,
    latest: DataFrame,
    as_of: _dt.datetime | str,
    with_cancellation: bool = True,
    known: DataFrame | None = None,
) -> DataFrame:
    """Every class of state or delta with its merged columns and ``action``.

    ``latest`` holds one enriched delta row per class.  New classes are
    inserted; stored classes not yet past are overwritten (nulls included),
    un-cancelled and re-flagged if the delta row was captured after what they
    hold; past ones stay frozen.  Stored classes missing from the delta which
    start after ``as_of`` are cancelled if the delta holds newer captures of
    their source.  So late captures fill gaps without undoing newer ones.

    ``state`` may be a part of the stored classes; ``known`` then holds the
    ``class_id`` of all that the delta may meet.  ``in_delta`` says whether the
    delta holds the class, ``stored_start`` is its start before the merge.
    """
    now = ts_lit(as_of)
    d = latest.select(
        "class_id",
        F.col("source").alias("d_source"),
        *[F.col(c).alias(f"d_{c}") for c in PAYLOAD],
        F.col("scraped_at").alias("d_scraped_at"),
        F.col("run_id").alias("d_run_id"),
        F.col("id").alias("d_id"),
        F.col("raw").alias("d_raw"),
        F.lit(True).alias("in_delta"),
    )
    sources = latest.groupBy(F.col("source").alias("_src")).agg(F.max("scraped_at").alias("src_newest"))
    s = state.select(*SILVER_COLUMNS).withColumn("in_state", F.lit(True))
    # The wide state is read once; new classes are found on its ids alone.
    new = d.join((state if known is None else known).select("class_id"), "class_id", "left_anti")
    joined = s.join(d, "class_id", "left").unionByName(new, allowMissingColumns=True)
    joined = joined.join(F.broadcast(sources), F.coalesce(F.col("source"), F.col("d_source")) == F.col("_src"), "left")

    in_state, in_delta = _is_true(F.col("in_state")), _is_true(F.col("in_delta"))
    newer = lambda captured: _is_true(captured.isNotNull() & (F.col("last_scraped_at").isNull() | (captured > F.col("last_scraped_at"))))
    action = (
        F.when(~in_state, F.lit(INSERTED))
        .when(in_delta & _is_true(F.col("is_past")), F.lit(FROZEN))
        .when(in_delta & newer(F.col("d_scraped_at")), F.lit(UPDATED))
        .when(
            F.lit(with_cancellation)
            & ~in_delta
            & newer(F.col("src_newest"))
            & _is_true(F.col("start_ts") > now)
            & ~_is_true(F.col("is_cancelled")),
            F.lit(CANCELLED),
        )
        .otherwise(F.lit(UNTOUCHED))
    )
    joined = joined.withColumn("action", action)
    applied = F.col("action").isin(INSERTED, UPDATED)
    inserted = F.col("action") == INSERTED

    def pick(name: str, delta_col: str) -> Column:
        return F.when(applied, F.col(delta_col)).otherwise(F.col(name)).alias(name)

    out = [
        F.col("class_id"),
        pick("source", "d_source"),
        *[pick(c, f"d_{c}") for c in PAYLOAD],
        F.when(inserted, now).otherwise(F.col("first_seen_at")).alias("first_seen_at"),
        F.when(applied | (F.col("action") == CANCELLED), now).otherwise(F.col("last_updated_at")).alias("last_updated_at"),
        pick("last_scraped_at", "d_scraped_at"),
        F.when(applied, F.lit(False)).when(F.col("action") == CANCELLED, F.lit(True)).otherwise(F.col("is_cancelled")).alias("is_cancelled"),
        F.when(applied, F.coalesce(F.col("d_start_ts") < now, F.lit(False))).otherwise(F.col("is_past")).alias("is_past"),
        pick("source_run_id", "d_run_id"),
        pick("source_snapshot_id", "d_id"),
        pick("raw_data", "d_raw"),
        F.col("action"),
        in_delta.alias("in_delta"),
        F.col("start_ts").alias("stored_start"),
    ]
    return joined.select(*out)


def upsert_actions(plan: DataFrame) -> DataFrame:
    """The upsert decision per class from a plan built without cancellation."""
    return plan.select(
        "class_id", "action", "is_past", "is_cancelled", "first_seen_at", "last_updated_at", "source_snapshot_id",
    )


def cancellations(plan: DataFrame) -> DataFrame:
    """``class_id, source, start_ts`` of the classes a merge plan cancels."""
    return plan.where(F.col("action") == CANCELLED).select("class_id", "source", "start_ts")


def merge_counters() -> list[Column]:
    """Aggregate expressions for the log's counters over a merge plan."""
    a = F.col("action")
    return [
        F.count_if("in_delta").alias("records_processed"),
        F.count_if(a == INSERTED).alias("records_inserted"),
        F.count_if(a == UPDATED).alias("records_updated"),
        F.count_if(a == CANCELLED).alias("records_cancelled"),
    ]


def latest_schedule(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Newest snapshot per ``(source, item_uid, start_ts)`` by run start time.

    Null keys group together; ties go to the lowest id.
    """
    run_cols = runs.select("run_id", F.col("started_at").alias("run_started_at"))
    cols = ["source", "item_uid", "start_ts", "id", "run_id", "class_name", "capacity", "spots_available", "status", "scraped_at"]
    df = snapshots.select(*cols).join(run_cols, "run_id", "inner")
    newest = latest_per_key(df, ["source", "item_uid", "start_ts"], [F.col("run_started_at").desc(), F.col("id").asc()])
    return newest.select(*cols, "run_started_at")


def latest_runs(runs: DataFrame) -> DataFrame:
    """The newest run of each source (ties: lowest run id)."""
    w = Window.partitionBy("source").orderBy(F.col("started_at").desc(), F.col("run_id").asc())
    return runs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("source", "run_id", "started_at", "git_sha")


def last_non_null_per_key(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per class, the newest non-null value of each payload column.

    One aggregation: for every column, ``max_by`` over the rows where it is
    non-null, ordered by capture time and then lowest id.
    """
    cols = ["id", "source", "raw", "scraped_at", *PAYLOAD]
    obs = N.observations(snapshots.select(*cols), profiles, enrich_counts=False)
    order = F.struct(F.col("scraped_at"), -F.col("id"))
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c) for c in PAYLOAD]
    return obs.groupBy("class_id").agg(*aggs)
