"""Edge cases of the item parsers, on small made-up items."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from slotwise.functions import times as TM
from slotwise.functions.text import strip_if_needed
from slotwise.operators import normalize as N
from slotwise.operators import occupancy as D

PROFILES = [("p_list", "list"), ("p_modal", "modal"), ("p_card", "card"), ("p_grid", "grid"), ("p_other", "other")]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(s, p, 20, s[:3], "en") for s, p in PROFILES]
    return spark.createDataFrame(rows, "source string, profile string, price_eur int, file_alias string, date_language string")


def snapshots(spark, items, scraped_at=dt.datetime(2025, 5, 12, 8, 0)):
    """Snapshot rows for ``(source, raw dict)`` items; typed columns start null."""
    rows = [
        (i, "run", src, None, None, None, None, None, None, None, None, None, None, scraped_at, json.dumps(raw))
        for i, (src, raw) in enumerate(items)
    ]
    schema = (
        "id bigint, run_id string, source string, item_uid string, class_name string, instructor string, location string, "
        "start_ts timestamp, end_ts timestamp, capacity int, spots_available int, status string, url string, "
        "scraped_at timestamp, raw string"
    )
    return spark.createDataFrame(rows, schema)


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_alias_resolution_skips_empty_but_keeps_zero_and_spaces(spark):
    df = snapshots(spark, [("p_other", {"class_name": "", "title": "Flow", "availability": 0, "instructor": " "})])
    row = by_id(N.resolve_aliases(df))[0]
    assert row["name"] == "Flow"
    assert row["ratio"] == "0"
    assert row["instructor"] == " "


@pytest.mark.parametrize(
    "ratio,expected",
    [("3 / 5", (3, 5)), ("3/5", (3, 5)), ("3 of 5", (3, 5)), ("-1 / 5", (-1, 5)),
     ("Not specified", (None, None)), ("", (None, None)), ("x/5", (None, None)), ("1/2/3", (None, None)),
     ("3 / 99999999999", (None, None))],
)
def test_parse_counts_needs_exactly_two_integers(spark, ratio, expected):
    df = snapshots(spark, [("p_other", {"availability": ratio})])
    row = by_id(N.parse_counts(df))[0]
    assert (row["spots_available"], row["capacity"]) == expected


def test_parse_counts_lenient_reads_each_side(spark):
    items = [{"availability": "x / 5"}, {"availability": "7"}, {"availability": "3of4"}, {"availability": "1/2/3"}]
    rows = by_id(N.parse_counts_lenient(snapshots(spark, [("p_other", i) for i in items])))
    assert (rows[0]["count"], rows[0]["capacity"]) == (None, 5)
    assert (rows[1]["count"], rows[1]["capacity"]) == (7, None)
    assert (rows[2]["count"], rows[2]["capacity"]) == (3, 4)
    assert (rows[3]["count"], rows[3]["capacity"]) == (1, None)


@pytest.mark.parametrize(
    "date,time,start,end",
    [
        ("26/6/2025", "17:30 - 18:25", dt.datetime(2025, 6, 26, 17, 30), dt.datetime(2025, 6, 26, 18, 25)),
        ("2025-06-26", "9:05", dt.datetime(2025, 6, 26, 9, 5), None),
        ("31/02/2025", "17:30 - 18:25", None, None),
        ("26/6/2025", "17:30-18:25", None, None),
        ("26/6/2025", "9:00 AM", None, None),
        ("26/6/2025", "23:30 - 00:20", dt.datetime(2025, 6, 26, 23, 30), dt.datetime(2025, 6, 26, 0, 20)),
    ],
)
def test_parse_time_ranges(spark, date, time, start, end):
    row = by_id(N.parse_time_ranges(snapshots(spark, [("p_other", {"date": date, "time": time})])))[0]
    assert (row["start_ts"], row["end_ts"]) == (start, end)


def test_grid_with_short_details_gets_defaults(spark, profiles):
    raw = {"status": "RESERVEER", "details": ["A", "9:00", "All", "Robin", "Room 1"], "date": "23/02/2025"}
    row = by_id(N.normalize_items(snapshots(spark, [("p_grid", raw)]), profiles))[0]
    assert (row["class_name"], row["location"], row["instructor"], row["start_ts"]) == ("ROW Class", "ROW Studio", None, None)


def test_card_and_modal_field_rules(spark, profiles):
    card = {"name": "REFORM 1", "date": "10/05/2025", "hour": "08:00 - 08:50", "address": "Dock 1", "instructor": "Sam", "availability": "17 / 17"}
    modal = {"date": "donderdag 3 april", "time": "18:15 - 19:05", "capacity": "2 / 7", "instructor": "Mika"}
    rows = by_id(N.normalize_items(snapshots(spark, [("p_card", card), ("p_modal", modal)]), profiles))
    assert rows[0]["class_name"] == "REFORM 1" and rows[0]["location"] == "Dock 1"
    assert rows[0]["start_ts"] == dt.datetime(2025, 5, 10, 8, 0) and rows[0]["capacity"] == 17
    assert rows[1]["class_name"] == "Group Class" and rows[1]["location"] == "Unknown Location"
    assert rows[1]["start_ts"] is None and rows[1]["capacity"] is None


def test_enrichment_by_profile(spark, profiles):
    items = [
        ("p_list", {"type": "Flow", "time": "09:00 - 09:55", "location": "South", "status": "Book", "date": "FRIDAY 4 APRIL"}),
        ("p_modal", {"date": "donderdag 3 april", "time": "18:15 - 19:05", "capacity": "2 / 7", "instructor": "Mika"}),
        ("p_grid", {"status": "RESERVEER", "details": ["BARRE", "7:40 AM", "All", "Robin", "Room 1", "6/9"], "date": "23/02/2025"}),
        ("p_modal", {"date": "donderdag 3 april", "time": "18:15 - 19:05", "capacity": "2/7", "instructor": "Mika"}),
        ("p_list", {"date": "TODAY", "time": "09:00 - 09:55", "availability": "x / 5"}),
    ]
    df = snapshots(spark, items)
    times = by_id(N.enrich_times(df, profiles, year=2025))
    counts = by_id(N.enrich_counts(df, profiles))
    assert (times[0]["start_ts"], times[0]["end_ts"]) == (dt.datetime(2025, 4, 4, 9, 0), dt.datetime(2025, 4, 4, 9, 55))
    assert (times[1]["start_ts"], times[1]["end_ts"]) == (dt.datetime(2025, 4, 3, 18, 15), dt.datetime(2025, 4, 3, 19, 5))
    assert (counts[1]["spots_available"], counts[1]["capacity"]) == (2, 7)
    assert (times[2]["start_ts"], times[2]["end_ts"]) == (dt.datetime(2025, 2, 23, 7, 40), dt.datetime(2025, 2, 23, 8, 30))
    assert (counts[2]["spots_available"], counts[2]["capacity"]) == (6, 9)
    assert (counts[3]["spots_available"], counts[3]["capacity"]) == (None, None)
    assert times[4]["start_ts"] is None
    assert (counts[4]["spots_available"], counts[4]["capacity"]) == (None, 5)


def test_grid_24_hour_time_keeps_null_end(spark, profiles):
    raw = {"status": "RESERVEER", "details": ["BARRE", "19:20", "All", "Robin", "Room 1", "6/9"], "date": "23/02/2025"}
    df = snapshots(spark, [("p_grid", raw)])
    norm = by_id(N.normalize_items(df, profiles))[0]
    assert (norm["start_ts"], norm["end_ts"]) == (dt.datetime(2025, 2, 23, 19, 20), None)
    stored = df.withColumns({"start_ts": F.lit(norm["start_ts"]), "end_ts": F.lit(None).cast("timestamp")})
    row = by_id(N.enrich_times(stored, profiles))[0]
    assert (row["start_ts"], row["end_ts"]) == (dt.datetime(2025, 2, 23, 19, 20), None)


def test_class_id_ignores_case_and_outer_white_space(spark, profiles):
    a = {"date": "26/06/2025", "time": "17:30 - 18:25", "class_name": "Flow", "location": "North"}
    b = {"date": "26/06/2025 ", "time": "17:30 - 18:25", "class_name": "\tFLOW\n", "location": "north "}
    c = {"date": "27/06/2025", "time": "17:30 - 18:25", "class_name": "Flow", "location": "North"}
    rows = by_id(N.assign_class_id(snapshots(spark, [("p_list", a), ("p_list", b), ("p_list", c)]), profiles))
    assert rows[0]["class_id"] == rows[1]["class_id"] != rows[2]["class_id"]
    assert rows[0]["class_id"].startswith("p_list:") and len(rows[0]["class_id"]) == len("p_list:") + 32


def test_swap_day_month(spark):
    df = snapshots(spark, [("p_other", {}), ("p_other", {})]).withColumn(
        "start_ts", F.when(F.col("id") == 0, F.lit(dt.datetime(2025, 1, 6, 9, 0))).otherwise(F.lit(dt.datetime(2025, 5, 18, 9, 0)))
    )
    rows = by_id(N.swap_day_month(df))
    assert rows[0]["swapped_ts"] == dt.datetime(2025, 6, 1, 9, 0)
    assert rows[1]["swapped_ts"] == dt.datetime(2025, 5, 18, 9, 0)


def test_header_dates(spark, profiles):
    items = [("p_list", {"date": d}) for d in ["TODAY", "SATURDAY 10 MAY", "sunday 11 jun", "MONDAY 12 FOO", "26/06/2025"]]
    rows = by_id(N.resolve_header_dates(snapshots(spark, items), profiles))
    assert (rows[0]["date_text"], rows[0]["resolved"]) == ("12/05/2025", True)
    assert (rows[1]["date_text"], rows[1]["resolved"]) == ("10/05/2025", True)
    assert (rows[2]["date_text"], rows[2]["resolved"]) == ("11/06/2025", True)
    assert (rows[3]["date_text"], rows[3]["resolved"]) == ("MONDAY 12 FOO", False)
    assert rows[4]["date_text"] == "26/06/2025"


def test_repair_dates_chain(spark):
    items = [{"date": "today"}, {"date": "2025-03-04"}, {"start_date": "2025-03-05 10:00:00"}, {"date": "SATURDAY 10 MAY"}, {"date": "garbage"}]
    rows = by_id(N.repair_dates(snapshots(spark, [("p_other", i) for i in items])))
    assert rows[0]["date"] == dt.date(2025, 5, 12)
    assert rows[1]["date"] == dt.date(2025, 3, 4)
    assert rows[2]["date"] == dt.date(2025, 3, 5)
    assert rows[3]["date"] == dt.date(2025, 5, 10)
    assert 4 not in rows


def test_booking_metrics_and_labels(spark):
    rows = [("a", 5, 5, False), ("b", 1, 4, True), ("c", 2, 0, False), ("d", None, 4, False)]
    df = spark.createDataFrame(rows, "class_id string, spots_available int, capacity int, is_cancelled boolean")
    m = D.booking_metrics(df).first()
    assert (m["total"], m["avg_fill"], m["pct_full"], m["pct_cancelled"]) == (4, 62.5, 50.0, 25.0)
    empty = D.booking_metrics(df.limit(0)).first()
    assert (empty["total"], empty["avg_fill"], empty["pct_full"], empty["pct_cancelled"]) == (0, 0.0, 0.0, 0.0)
    labels = spark.createDataFrame([(75.0,), (50.0,), (75.1,)], "avg double").select(D._label(F.col("avg")).alias("l"))
    assert [r["l"] for r in labels.collect()] == ["Average", "Low", "Good"]


def test_location_filter_is_literal(spark):
    from slotwise.operators import reports as R

    rows = [("a", "x", "North_Hall", dt.datetime(2030, 1, 1, 9), 10, 5, False), ("b", "x", "NorthXHall", dt.datetime(2030, 1, 1, 9), 10, 5, False)]
    silver = spark.createDataFrame(rows, "class_id string, source string, location string, start_ts timestamp, capacity int, spots_available int, is_cancelled boolean")
    got = R.classes_by_location_time(silver, dt.datetime(2029, 1, 1), location="north_h").collect()
    assert [r["location"] for r in got] == ["North_Hall"]


def test_date_texts_need_an_english_weekday_and_nothing_after(spark, profiles):
    heads = ["FOO 10 MAY", "SATURDAY 10 MAY 2024 late", "donderdag 10 april", "Saturday 10 May", "SAT 10 MAY"]
    rows = spark.createDataFrame([(i, h, dt.datetime(2025, 5, 12)) for i, h in enumerate(heads)], "id int, text string, at timestamp")
    text, resolved = TM.header_date_text(F.col("text"), F.col("at"), F.lit(2025))
    assert [r[0] for r in rows.select(resolved).collect()] == [False, False, False, True, True]
    repaired = N.with_repaired_date(rows, "text", "at").orderBy("id").collect()
    assert [r["date"] for r in repaired] == [None, None, None, dt.date(2025, 5, 10), dt.date(2025, 5, 10)]


def test_trimming_only_if_needed_changes_no_result(spark):
    texts = [None, "", " ", "a", " a", "a\t", "\u3000a b\xa0", "a\x1c", "\x85é", "é", "é ", "\x7fa\x00", "~ !", "\n~"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_if_needed(F.col("t")).alias("s")).collect()
    assert [(r["t"], r["s"]) for r in rows] == [(t, t and t.strip()) for t in texts]


def test_class_id_tells_text_from_falsy_values(spark, profiles):
    # Made-up items: only the texts count as given.
    names = [0, False, None, "", [], {}, 0.0, "unknown", "0", "false", "[]", "{}"]
    df = snapshots(spark, [("p_list", {"date": "1/2/2025", "time": "x", "class_name": name, "location": "North"}) for name in names])
    rows = by_id(N.assign_class_id(df.withColumn("class_name", F.lit(None).cast("string")), profiles))
    ids = [rows[i]["class_id"] for i in range(len(names))]
    assert len(set(ids[:8])) == 1 and len(set(ids[7:])) == 5
