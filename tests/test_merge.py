"""Merge rules, merge-job behaviour and the closed-form backfill."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from slotwise.operators import merge as M
from slotwise.operators.bitmaps import BITS, fetch_rows
from slotwise.plans import incremental as I
from slotwise.plans.tables import Tables, history_as_of
from slotwise.sources.known_ids import KnownIds
from slotwise.sources.tables import MERGE_LOG_SCHEMA, SILVER, SILVER_SCHEMA, SNAPSHOT_SCHEMA, conform

AS_OF = dt.datetime(2025, 6, 10, 12, 0)
FUTURE, PAST, SEEN = dt.datetime(2025, 6, 12, 9, 0), dt.datetime(2025, 6, 9, 9, 0), dt.datetime(2025, 6, 1)


def state_row(cid, source, start, cancelled=False, past=False):
    return {
        "class_id": cid, "source": source, "class_name": "old", "start_ts": start, "capacity": 10, "spots_available": 1,
        "first_seen_at": SEEN, "last_updated_at": SEEN, "last_scraped_at": SEEN,
        "is_cancelled": cancelled, "is_past": past, "source_snapshot_id": 0,
    }


def delta_row(cid, source, start, sid):
    return {
        "class_id": cid, "id": sid, "run_id": "r1", "source": source, "class_name": "new", "start_ts": start,
        "capacity": 10, "spots_available": 5, "scraped_at": dt.datetime(2025, 6, 10, 8, 0), "raw": "{}",
    }


@pytest.fixture(scope="module")
def scenario(spark):
    state = [
        state_row("b", "P", FUTURE), state_row("c", "P", FUTURE, cancelled=True), state_row("d", "P", PAST, past=True),
        state_row("e", "P", PAST), state_row("f", "P", FUTURE), state_row("g", "Q", FUTURE),
        state_row("h", "P", None), state_row("i", "P", PAST),
    ]
    delta = [delta_row(c, "P", s, n) for n, (c, s) in enumerate([("a", FUTURE), ("b", FUTURE), ("c", FUTURE), ("d", PAST), ("e", PAST)], 1)]
    state_df = conform(spark.createDataFrame([tuple(r.get(f.name) for f in SILVER_SCHEMA) for r in state], SILVER_SCHEMA), SILVER_SCHEMA)
    delta_schema = "class_id string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOT_SCHEMA)
    cols = ["class_id"] + [f.name for f in SNAPSHOT_SCHEMA]
    delta_df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in delta], delta_schema)
    return state_df, delta_df


def test_merge_rules(scenario):
    state, delta = scenario
    plan = M.merge_plan(state, delta, AS_OF)
    rows = {r["class_id"]: r for r in plan.collect()}
    expected = {"a": "inserted", "b": "updated", "c": "updated", "d": "frozen", "e": "updated",
                "f": "cancelled", "g": "untouched", "h": "untouched", "i": "untouched"}
    assert {k: r["action"] for k, r in rows.items()} == expected
    assert rows["a"]["first_seen_at"] == AS_OF and rows["a"]["is_cancelled"] is False
    assert rows["b"]["class_name"] == "new" and rows["b"]["first_seen_at"] == SEEN and rows["b"]["last_updated_at"] == AS_OF
    assert rows["c"]["is_cancelled"] is False
    assert rows["d"]["class_name"] == "old" and rows["d"]["last_updated_at"] == SEEN
    assert rows["e"]["is_past"] is True and rows["e"]["class_name"] == "new"
    assert rows["f"]["is_cancelled"] is True and rows["f"]["last_updated_at"] == AS_OF
    assert rows["g"]["is_cancelled"] is False and rows["h"]["is_cancelled"] is False
    assert rows["i"]["is_past"] is False
    counters = plan.agg(*M.merge_counters()).first().asDict()
    assert counters == {"records_processed": 5, "records_inserted": 1, "records_updated": 3, "records_cancelled": 1}


def test_upsert_view_leaves_cancellation_out(scenario):
    state, delta = scenario
    rows = {r["class_id"]: r for r in M.upsert_actions(M.merge_plan(state, delta, AS_OF, with_cancellation=False)).collect()}
    assert rows["f"]["action"] == "untouched" and rows["f"]["is_cancelled"] is False


def _store(spark, folder):
    t = Tables(spark, folder)
    store = I.MergeStore(spark, tempfile.mkdtemp(prefix="run-"))
    store.seed(t.path(SILVER), t.log)
    return t, store


def test_merge_job_publishes_logs_and_retries_harmlessly(spark, tiny):
    t, store = _store(spark, tiny)
    as_of = t.snapshots.agg(F.max("scraped_at")).first()[0]
    before = store.classes.version()
    row = I.run_incremental(store, t.snapshots, t.runs, t.profiles, as_of).first()
    assert row["status"] == "completed" and row["records_processed"] > 0
    assert store.classes.version() == before + 1
    state = store.state()
    assert state.count() == state.select("class_id").distinct().count()
    first = sorted(map(tuple, state.collect()))
    again = I.run_incremental(store, t.snapshots, t.runs, t.profiles, as_of).first()
    assert (again["records_processed"], again["records_inserted"], again["records_updated"], again["records_cancelled"]) == (0, 0, 0, 0)
    assert sorted(map(tuple, store.state().collect())) == first
    assert store.classes.version() == before + 1


def test_failed_merge_logs_failure_and_keeps_state(spark, tiny):
    t, store = _store(spark, tiny)
    version = store.classes.version()
    broken = t.snapshots.withColumn("raw", F.raise_error(F.lit("made-up failure for the test")))
    as_of = t.snapshots.agg(F.max("scraped_at")).first()[0]
    row = I.run_incremental(store, broken, t.runs, t.profiles, as_of).first()
    assert row["status"] == "failed" and row["records_processed"] == 0 and "made-up failure" in row["error_message"]
    assert store.classes.version() == version


def _replay(state: dict, chunk_rows: list[dict], as_of) -> dict:
    """Apply newest-per-chunk rows one chunk at a time, as the backfill defines."""
    for r in sorted(chunk_rows, key=lambda r: r["chunk"]):
        s = state.get(r["class_id"])
        if s is None or (r["scraped_at"] > s["last_scraped_at"] and not s["is_past"]):
            new = dict(s or {"first_seen_at": as_of, "is_cancelled": False})
            new.update(last_scraped_at=r["scraped_at"], source_snapshot_id=r["id"], last_updated_at=as_of,
                       is_past=bool(r["start_ts"] is not None and r["start_ts"] < as_of))
            state[r["class_id"]] = new
    return state


def test_backfill_matches_sequential_replay(spark, small):
    t = Tables(spark, small)
    as_of = dt.datetime(2025, 4, 1)
    state = conform(t.silver, SILVER_SCHEMA)
    result = {r["class_id"]: r for r in I.backfill_plan(state, t.snapshots, t.runs, t.profiles, as_of, 7).collect()}

    rows = t.snapshots.join(t.runs.select("run_id"), "run_id", "left_semi")
    first = rows.agg(F.min("scraped_at")).first()[0]
    from slotwise.operators import normalize as N
    from slotwise.profiles import with_profile

    df = N.with_class_id(N.with_raw(with_profile(rows, t.profiles)))
    df = df.withColumn("chunk", F.floor((F.unix_micros("scraped_at") - F.unix_micros(F.lit(first))) / (7 * 86400 * 10**6)))
    newest = M.latest_per_key(N.drop_work(df), ["class_id", "chunk"], M.newest_first())
    enriched = N.drop_work(N.with_enrichment(N.with_raw(newest)))
    chunk_rows = [r.asDict() for r in enriched.select("class_id", "chunk", "id", "scraped_at", "start_ts").collect()]
    initial = {r["class_id"]: {"last_scraped_at": r["last_scraped_at"], "is_past": bool(r["is_past"]),
                               "first_seen_at": r["first_seen_at"], "is_cancelled": r["is_cancelled"],
                               "source_snapshot_id": r["source_snapshot_id"], "last_updated_at": r["last_updated_at"]}
               for r in state.collect()}
    expected = _replay(initial, chunk_rows, as_of)
    assert set(result) == set(expected)
    for cid, e in expected.items():
        got = result[cid]
        for k in ["last_scraped_at", "is_past", "first_seen_at", "source_snapshot_id", "last_updated_at", "is_cancelled"]:
            assert got[k] == e[k], (cid, k, got[k], e[k])


def test_driver_time_zone_does_not_shift_the_merge_window(spark, tiny, monkeypatch):
    t = Tables(spark, tiny)

    def window():
        mark, as_of = M.high_water_mark_value(t.log), history_as_of(t)
        return mark, as_of, M.read_delta(t.snapshots, t.runs, mark, as_of, upper_bound=True).count()

    expected = window()
    with monkeypatch.context() as m:
        m.setenv("TZ", "America/New_York")
        time.tzset()
        assert window() == expected
    time.tzset()


def test_log_schema_round_trip(spark):
    store = I.MergeStore(spark, tempfile.mkdtemp(prefix="run-"))
    row = store.append_log(I._log_row("x", AS_OF, AS_OF, {}, "completed", None))
    assert row.schema == MERGE_LOG_SCHEMA and row.first()["id"] == 1


def test_stream_merge_equals_batch_merges_with_same_boundaries(spark, small):
    from slotwise.streaming.merge import merge_stream

    t = Tables(spark, small)
    bounds = t.snapshots.agg(F.min("scraped_at").alias("lo"), F.max("scraped_at").alias("hi")).first()
    middle = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    waves = [t.snapshots.where(F.col("scraped_at") <= F.lit(middle)), t.snapshots.where(F.col("scraped_at") > F.lit(middle))]

    work = tempfile.mkdtemp(prefix="run-")
    streamed = I.MergeStore(spark, f"{work}/stream")
    streamed.seed(t.path(SILVER), t.log)
    batch = I.MergeStore(spark, f"{work}/batch")
    batch.seed(t.path(SILVER), t.log)
    for i, wave in enumerate(waves):
        wave.write.mode("append").parquet(f"{work}/landing")
        merge_stream(spark, f"{work}/landing", streamed, t.runs, t.profiles, f"{work}/checkpoint").awaitTermination()
        as_of = wave.agg(F.max("scraped_at")).first()[0]
        I.run_merge(batch, wave.join(t.runs.select("run_id"), "run_id", "left_semi"), t.profiles, as_of, f"wave_{i}")

    cols = SILVER_SCHEMA.fieldNames()
    assert sorted(map(tuple, streamed.state().select(*cols).collect()), key=str) == sorted(
        map(tuple, batch.state().select(*cols).collect()), key=str
    )


def test_failed_batch_is_merged_after_a_restart(spark, tiny, monkeypatch):
    """A merge error stops the stream; the restarted one loses nothing, and
    runs registered since the start count."""
    import slotwise.streaming.merge as stream

    t = Tables(spark, tiny)
    work = tempfile.mkdtemp(prefix="run-")
    t.snapshots.write.parquet(f"{work}/landing")
    asked = []

    def runs():
        asked.append(1)
        return t.runs

    def states(name, fail):
        store = I.MergeStore(spark, f"{work}/{name}")
        store.seed(t.path(SILVER), t.log)
        start = lambda: stream.merge_stream(spark, f"{work}/landing", store, runs, t.profiles, f"{work}/{name}-checkpoint").awaitTermination()
        if fail:
            failed = I._log_row("x", AS_OF, AS_OF, {}, "failed", "storage was away")
            with monkeypatch.context() as m:
                m.setattr(stream, "run_merge", lambda store, *args: store.append_log(failed))
                with pytest.raises(Exception, match="storage was away"):
                    start()
        start()
        return sorted((r["class_id"], str(r["last_scraped_at"]), r["is_cancelled"]) for r in store.state().collect())

    assert states("interrupted", True) == states("plain", False)
    assert len(asked) == 3


def test_late_rows_are_merged_once_whenever_they_arrive(spark, tiny):
    t, store = _store(spark, tiny)
    as_of = history_as_of(t)
    registered = t.snapshots.join(t.runs.select("run_id"), "run_id", "left_semi")
    missing = F.col("id") % 3 == 0
    mark = M.high_water_mark_value(t.log)
    ids = lambda df: sorted({r["id"] for r in df.select("id").collect()})

    early = t.snapshots.where(~missing)
    assert ids(I.merge_delta(store, early, t.runs, as_of)) == ids(registered.where(~missing & (F.col("scraped_at") > M.ts_lit(mark))))
    assert I.run_incremental(store, early, t.runs, t.profiles, as_of).first()["status"] == "completed"
    # All of the rows that come later are older than the last merge.
    assert ids(I.merge_delta(store, t.snapshots, t.runs, as_of)) == ids(registered.where(missing))
    before = {r["class_id"]: r for r in store.state().collect()}
    assert I.run_incremental(store, t.snapshots, t.runs, t.profiles, as_of).first()["records_processed"] > 0
    assert ids(I.merge_delta(store, t.snapshots, t.runs, as_of)) == []
    for row in store.state().collect():
        old = before.get(row["class_id"])
        assert old is None or row["last_scraped_at"] >= old["last_scraped_at"]
        assert old is None or row["last_scraped_at"] > old["last_scraped_at"] or row["source_snapshot_id"] == old["source_snapshot_id"]


def test_long_known_ranges_leave_the_missing_ids(spark):
    known, n = KnownIds(spark, tempfile.mkdtemp(prefix="run-") + "/known"), BITS
    assert not known.exist() and known.missing_from(spark.range(3)).count() == 3
    rows = spark.range(1, 5 * n).where(~F.col("id").isin(1, 3 * n + 7, 3 * n + 8))
    known.add(rows.where(F.col("id") % 2 == 0), "a")
    known.add(rows.where(F.col("id") % 2 == 1), "b")
    assert sorted(known.loads()) == ["a", "b"]
    found = known.missing_from(spark.range(-3, 5 * n + 10).withColumn("bucket", F.lit("clash")))
    assert sorted(r["id"] for r in found.collect()) == [-3, -2, -1, 0, 1, 3 * n + 7, 3 * n + 8, *range(5 * n, 5 * n + 10)]


def test_merge_rewrites_only_what_it_changes(spark, small):
    t, store = _store(spark, small)
    as_of = history_as_of(t)
    I.run_incremental(store, t.snapshots, t.runs, t.profiles, as_of)
    later = as_of + dt.timedelta(hours=5)
    source = t.profiles.where("profile = 'list'").join(t.snapshots.select("source").distinct(), "source").agg(F.min("source")).first()[0]
    # The source is captured again, without half of its classes.
    again = t.snapshots.where((F.col("source") == source) & (F.col("id") % 2 == 0)).withColumns({"id": F.col("id") + 10_000_000, "scraped_at": M.ts_lit(later)})
    snapshots = t.snapshots.unionByName(again)
    latest = M.newest_delta_per_class(I.merge_delta(store, snapshots, t.runs, later), t.profiles)
    whole = sorted(map(tuple, M.merge_plan(store.state(), latest, later).select(*M.SILVER_COLUMNS).collect()), key=str)
    before = store.classes.parts()
    row = I.run_incremental(store, snapshots, t.runs, t.profiles, later).first()
    after = store.classes.parts()
    assert row["records_updated"] + row["records_cancelled"] > 0
    assert sorted(map(tuple, store.state().collect()), key=str) == whole
    changed = {part for part in before.keys() | after.keys() if before.get(part) != after.get(part)}
    assert changed and all(part.startswith(f"{source}.") for part in changed) and len(changed) < len(after) / 2


def test_fetching_few_rows_of_many(spark):
    table = spark.range(-500, 40_000).withColumn("text", F.col("id").cast("string"))
    chosen = spark.createDataFrame([(i, -i) for i in [*range(-9, 9), 39_999, 50_000]], "id long, mark long")
    found = fetch_rows(table.unionByName(table.limit(600)), chosen).collect()
    assert {(r["id"], r["text"], r["mark"]) for r in found} == {(i, str(i), -i) for i in [*range(-9, 9), 39_999]}
    assert fetch_rows(table, chosen.limit(0)).collect() == []
