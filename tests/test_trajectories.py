"""Trajectories, bands, lead times and distributed ranking on small made-up observations."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slotwise.operators import trajectories as T
from slotwise.operators.ranking import global_rank

OBS_SCHEMA = (
    "class_id string, id bigint, source string, scraped_at timestamp, instructor string, start_ts timestamp, "
    "capacity int, spots_available int"
)
DAY = dt.datetime(2025, 5, 1, 8, 0)


def obs(spark, series: dict[str, list[int | None]], capacity: int = 100, repeat_last: bool = False):
    """One observation per value, a day apart; optionally a repeated copy of the newest."""
    rows, next_id = [], 0
    for cid, values in series.items():
        for i, v in enumerate(values):
            rows.append((cid, next_id, "s", DAY + dt.timedelta(days=i), "Coach", DAY + dt.timedelta(days=20), capacity, v))
            next_id += 1
        if repeat_last:
            rows.append(rows[-1])
    return spark.createDataFrame(rows, OBS_SCHEMA)


def test_trajectories_offsets_and_copies(spark):
    df = obs(spark, {"a": [5, 4, 3], "b": [7]}, repeat_last=True)
    rows = T.trajectories(df, max_points=2).orderBy("offset").collect()
    assert [(r["class_id"], r["offset"], r["spots_available"]) for r in rows] == [("a", -1, 4), ("a", 0, 3)]


def test_band_example_pads_with_oldest_value(spark):
    df = obs(spark, {"a": [1, 2, 3], "b": [4, 6], "c": [9]})
    rows = {r["offset"]: r for r in T.trajectory_bands(df).collect()}
    assert sorted(rows) == [-2, -1, 0]
    assert [rows[o]["mean_pct"] for o in (-2, -1, 0)] == [2.5, 3.0, 4.5]
    assert [rows[o]["p25_pct"] for o in (-2, -1, 0)] == [1.75, 2.5, 3.75]
    assert [rows[o]["series"] for o in (-2, -1, 0)] == [2, 2, 2]


def test_approximate_band_stays_within_rank_bound(spark):
    values = {f"c{i:03d}": [i % 17, (i * 7) % 23] for i in range(300)}
    df = obs(spark, values)
    exact = {r["offset"]: r for r in T.trajectory_bands(df).collect()}
    approx = {r["offset"]: r for r in T.trajectory_bands(df, approximate=True).collect()}
    for o, e in exact.items():
        assert approx[o]["series"] == e["series"]
        assert approx[o]["mean_pct"] == pytest.approx(e["mean_pct"], rel=1e-9)
        pts = sorted(r[1] for r in (((i, v[1 if o == 0 else 0])) for i, v in enumerate(values.values())))
        n = len(pts)
        for q, name in [(0.25, "p25_pct"), (0.75, "p75_pct")]:
            lo = max(0, int((q * (n - 1) - 0.01 * n) // 1))
            hi = min(n - 1, -int(-(q * (n - 1) + 0.01 * n) // 1))
            assert pts[lo] <= approx[o][name] <= pts[hi]


def test_sellout_lead_time_window(spark):
    rows = []
    for i, ahead in enumerate([0, 30, 31, -1]):
        start = DAY + dt.timedelta(days=40)
        rows.append((f"k{i}", i, "s", start - dt.timedelta(days=ahead), None, start, 10, 0))
        rows.append((f"k{i}", 100 + i, "s", start - dt.timedelta(days=ahead + 1), None, start, 10, 3))
    df = spark.createDataFrame(rows, OBS_SCHEMA)
    got = {r["class_id"]: r for r in T.sellout_lead_time(df).collect()}
    assert sorted(got) == ["k0", "k1"]
    assert got["k0"]["days_in_advance"] == 0 and got["k1"]["days_in_advance"] == 30
    assert got["k0"]["instructor"] == "Unknown" and got["k0"]["time_slot"] == "08:00"
    booked = T.sellout_lead_time(df.withColumn("spots_available", F.col("capacity")), count_means="booked")
    assert booked.count() == 2


def test_lead_time_histogram_has_every_day(spark):
    leads = spark.createDataFrame([("s", 3), ("s", 3), ("t", 0)], "studio string, days_in_advance int")
    rows = T.lead_time_histogram(leads).collect()
    assert len(rows) == 62
    assert {(r["studio"], r["days"]): r["classes"] for r in rows}[("s", 3)] == 2


def test_global_rank_is_a_permutation(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("v"))
    ranked = global_rank(df, [F.col("v").desc()])
    got = sorted((r["rank"], r["v"]) for r in ranked.collect())
    assert got == [(i + 1, 4999 - i) for i in range(5000)]


def test_lead_time_summary_against_python(spark):
    import statistics

    leads = [("s", 3, "09:15"), ("s", 5, "10:00"), ("s", 4, "09:45"), ("t", 7, "18:30")]
    df = spark.createDataFrame(leads, "studio string, days_in_advance int, time_slot string")
    sources = spark.createDataFrame([("s",), ("t",), ("u",)], "source string")
    got = {r["source"]: r.asDict() for r in T.lead_time_summary(df, sources).collect()}
    days = [3, 5, 4]
    assert got["s"]["classes"] == 3 and got["s"]["mean_days"] == round(statistics.mean(days), 1)
    assert got["s"]["std_days"] == round(statistics.stdev(days), 1) and (got["s"]["min_days"], got["s"]["max_days"]) == (3, 5)
    assert got["s"]["peak_hour"] == "9"
    assert got["t"]["std_days"] is None and got["t"]["peak_hour"] == "18"
    assert (got["u"]["classes"], got["u"]["mean_days"], got["u"]["peak_hour"]) == (0, None, "N/A")


def test_exclusive_running_sum(spark):
    from slotwise.operators.ranking import exclusive_running_sum

    df = spark.createDataFrame([(f"f{i:04d}", i % 7) for i in range(1000)], "path string, n long").repartition(5)
    got = {r["path"]: r["offset"] for r in exclusive_running_sum(df, [F.col("path")], "n").collect()}
    running, want = 0, {}
    for i in range(1000):
        want[f"f{i:04d}"] = running
        running += i % 7
    assert got == want
