"""Jobs over the snapshot history, on small hand-worked inputs and laws."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from slotwise.functions import times as TM
from slotwise.operators import history as H
from slotwise.operators import merge as M
from slotwise.operators import normalize as N
from slotwise.plans import booking
from slotwise.plans.observations import ObservationStore
from slotwise.plans.tables import Tables
from slotwise.sources.tables import SNAPSHOT_SCHEMA
from slotwise.streaming.alerts import reopened_spots

START = dt.datetime(2025, 3, 10, 9)


def row(id, day, spots, capacity=10, run="r1", source="s", name="Flow", start=START, raw=None):
    values = {"id": id, "run_id": run, "source": source, "item_uid": "u", "class_name": name, "location": "Hall", "start_ts": start,
              "capacity": capacity, "spots_available": spots, "scraped_at": dt.datetime(2025, 3, day, 8), "raw": raw or json.dumps({"uid": "u", "name": name})}
    return tuple(values.get(f) for f in SNAPSHOT_SCHEMA.fieldNames())


def table(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


@pytest.fixture(scope="module")
def profiles(spark):
    return spark.createDataFrame([("s", "other", 20, "s", "en"), ("c", "card", 20, "c", "en")],
                                 "source string, profile string, price_eur int, file_alias string, date_language string")


def test_changes_start_a_version_each(spark, profiles):
    rows = [row(1, 1, 3), row(2, 2, 3), row(2, 2, 3), row(3, 3, 0), row(4, 4, 3)]
    got = H.class_changes(table(spark, rows), profiles).orderBy("version").collect()
    assert [(r["version"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["spots_available"], r["observations"]) for r in got] == [
        (1, 1, 3, 3, 2), (2, 3, 4, 0, 1), (3, 4, None, 3, 1)]


def test_only_missing_starts_are_parsed(spark):
    # Made-up list items, one with a stored start.
    raw = '{"date":"7/3/2025","time":"09:00 - 10:00"}'
    df = N.with_raw(table(spark, [row(1, 1, 3, raw=raw), row(2, 1, 3, start=None, raw=raw)]).withColumn("profile", F.lit("list")))
    texts = df.withColumns(TM.enrich_time_stages(F.col("profile"), F.col("_m"), F.col("_details"), F.lit(2025), F.col("start_ts"))[0])
    assert {r["id"]: (r["_enr_date"], r["_enr_time"]) for r in texts.collect()} == {1: (None, None), 2: ("7/3/2025", "09:00 - 10:00")}
    assert {r["id"]: r["start_ts"] for r in N.with_enrichment(df).collect()} == {1: START, 2: dt.datetime(2025, 3, 7, 9)}


def test_generated_methods_are_short_enough_for_the_jvm_to_compile(spark, profiles, capsys):
    obs = H.class_observations(table(spark, [row(1, 1, 3)]), profiles)
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else the plan shows no code yet
    try:
        obs.explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


@pytest.mark.parametrize("time, start, end", [
    ("09:00 - 10:15", (9, 0), (10, 15)), (" 9:5 - +10: 15 ", (9, 5), (10, 15)), ("09:00", None, None), ("09:00 - 10:00 - 11:00", None, None),
    ("09:00 - ", None, None), ("9 - 10", None, None), ("24:00 - 25:00", None, None), ("", None, None),
])
def test_missing_times_come_from_a_range(spark, profiles, time, start, end):
    # Made-up list items.
    item = json.dumps({"date": "7/3/2025", "time": time})
    lists = profiles.withColumn("profile", F.lit("list"))
    got = N.enrich_times(table(spark, [row(1, 1, 3, start=None, raw=item)]), lists).first()
    at = lambda clock: clock and dt.datetime(2025, 3, 7, *clock)
    assert (got["start_ts"], got["end_ts"]) == (at(start), at(end))


def test_booking_curve_takes_the_newest_observation_of_a_day(spark, profiles):
    rows = [row(1, 9, 10), row(2, 9, 4), row(3, 9, 5), row(4, 8, -1), row(5, 11, 1), row(6, 7, 1, capacity=0)]
    got = H.booking_curve(H.class_observations(table(spark, rows), profiles)).orderBy("days_ahead").collect()
    assert [(r["days_ahead"], r["classes"], round(r["mean_fill_pct"], 6)) for r in got] == [(1, 1, 0.0), (2, 1, 110.0)]


def test_full_class_that_opens_again(spark, profiles):
    rows = [row(1, 1, 2), row(2, 2, 0), row(3, 3, 0), row(4, 4, None, capacity=None), row(5, 5, 1), row(6, 6, 2), row(7, 7, 0), row(8, 11, 3)]
    obs = H.class_observations(table(spark, rows), profiles)
    got = H.reopened_spots(obs).collect()
    assert [(r["id"], r["full_since"].day, r["spots_available"]) for r in got] == [(5, 2, 1)]


def test_streamed_alerts_equal_those_of_the_whole_table(spark, tiny):
    t = Tables(spark, tiny)
    whole = H.reopened_spots(H.class_observations(t.snapshots, t.profiles))
    assert sorted(map(tuple, reopened_spots(spark, tiny).collect())) == sorted(map(tuple, whole.collect()))


REPORTS = {
    "trajectories": {}, "most_observed_trajectories": {}, "trajectories_by_dimension": {"dimension": "hour"}, "trajectory_bands": {"max_points": 4},
    "recent_trajectories": {"days": 9}, "popular_slot_trajectories": {}, "sellout_lead_time": {},
}


@pytest.fixture(scope="module")
def published(spark, small):
    """Observations loaded in three overlapping parts, late ones last."""
    t = Tables(spark, small)
    store = ObservationStore(spark, tempfile.mkdtemp(prefix="run-"))
    for part in (t.snapshots.where("id % 5 > 1 and scraped_at < '2025-04-01'"), t.snapshots.where("id % 5 > 0"), t.snapshots, t.snapshots):
        store.load(part, t.profiles)
    return store


def test_observations_do_not_depend_on_the_loads(spark, small, published):
    t = Tables(spark, small)
    whole = H.class_observations(t.snapshots, t.profiles)
    assert sorted(map(tuple, published.observations().select(*whole.columns).collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_read_the_same_from_published_observations(spark, small, published, name):
    report = getattr(booking, name)
    rows = lambda df: sorted(map(str, df.collect()))
    expected = rows(report(spark, small, **REPORTS[name]))
    assert expected and rows(report(spark, "/no/such/folder", published=published, **REPORTS[name])) == expected


def test_a_load_that_dies_is_repeated_without_copies(spark, tiny, monkeypatch):
    t = Tables(spark, tiny)
    store = ObservationStore(spark, tempfile.mkdtemp(prefix="run-"))

    def dies(*args):
        raise OSError("made-up failure for the test")

    with monkeypatch.context() as m:
        m.setattr(store.known, "add", dies)
        with pytest.raises(OSError):
            store.load(t.snapshots, t.profiles)
    assert store.observations().isEmpty()
    store.load(t.snapshots, t.profiles)
    assert store.observations().count() == t.snapshots.select("id").distinct().count()
    assert sorted(map(str, booking.trajectories(spark, tiny, published=store).collect())) == sorted(map(str, booking.trajectories(spark, tiny).collect()))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_rows_are_chosen_without_sorting_item_texts(spark):
    rows = [row(1, 1, 5), row(2, 2, 4), row(2, 2, 4), row(4, 2, 3), row(3, 1, 1, name="Yoga")]
    profiles = spark.createDataFrame([("s", "list")], "source string, profile string")
    newest = M.latest_per_class(table(spark, rows), profiles)
    assert sorted(r["id"] for r in newest.collect()) == [2, 3]
    assert "Window" not in plan_of(newest)


def test_newest_points_are_worked_in_by_the_report_that_needs_them(spark):
    profiles = spark.createDataFrame([("s", "list")], "source string, profile string")
    store = ObservationStore(spark, tempfile.mkdtemp(prefix="run-"))
    for rows in ([row(1, 1, 5), row(2, 2, 4)], [row(2, 2, 4), row(3, 3, 3)]):
        store.load(table(spark, rows), profiles)
    assert store.series.version() == -1
    assert [[p["id"] for p in r["points"]] for r in store.newest_points(10).collect()] == [[3, 2, 1]]
    version = store.series.version()
    store.newest_points(10)
    assert store.series.version() == version  # nothing new, nothing written
