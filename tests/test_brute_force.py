"""The flagship path against a plain-Python reading of the same rules.

Class ids, the newest observation per class, the count re-read and the
per-source fill summary are recomputed row by row in Python over every
snapshot of the small tables and compared with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import tempfile

import pyarrow.parquet as pq
import pytest

from slotwise.operators import normalize as N
from slotwise.plans import overview
from slotwise.plans.tables import Tables
from slotwise.profiles import IDENTITY_KEYS

STORED = {"class_name", "instructor", "location", "start_ts"}


def _truthy(v) -> bool:
    return v not in (None, "", 0, False) and v != [] and v != {}


def _text(v) -> str:
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _class_id(row: dict, profile: str) -> str:
    try:
        raw = json.loads(row["raw"])
    except ValueError:
        raw = None
    raw = raw if isinstance(raw, dict) else {}
    details = raw.get("details") if isinstance(raw.get("details"), list) else []
    values = []
    for key in IDENTITY_KEYS[profile]:
        if key.startswith("details["):
            i = int(key[8:-1])
            v = details[i] if i < len(details) else None
        else:
            v = raw.get(key)
        if _truthy(v):
            value = _text(v)
        elif key in STORED and row.get(key) is not None and row.get(key) != "":
            stored = row[key]
            value = stored.strftime("%Y-%m-%d %H:%M:%S") if key == "start_ts" else stored
        else:
            value = "unknown"
        values.append(value.lower().strip())
    return row["source"] + ":" + hashlib.md5("|".join(values).encode("utf-8")).hexdigest()


def _int(text):
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


def _recount(row: dict, profile: str):
    cap, spots = row["capacity"], row["spots_available"]
    if cap is not None and cap != 0:
        return cap, spots
    raw = json.loads(row["raw"]) if row["raw"] else {}
    raw = raw if isinstance(raw, dict) else {}
    if profile == "list":
        text, sep = raw.get("availability"), " / "
    elif profile == "modal":
        text, sep = raw.get("capacity"), " / "
    elif profile == "grid":
        d = raw.get("details") if isinstance(raw.get("details"), list) else []
        text, sep = (d[5] if len(d) > 5 else None), "/"
    else:
        return cap, spots
    if not isinstance(text, str) or not text or sep not in text:
        return cap, spots
    parts = text.split(sep)
    if len(parts) != 2 or _int(parts[1]) is None:
        return cap, spots
    cap = _int(parts[1])
    if _int(parts[0]) is not None:
        spots = _int(parts[0])
    return cap, spots


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def python_rows(folder):
    snaps = pq.read_table(f"{folder}/snapshots.parquet").to_pylist()
    profiles = {r["source"]: r["profile"] for r in pq.read_table(f"{folder}/studio_profiles.parquet").to_pylist()}
    for r in snaps:
        for k in ("start_ts", "scraped_at"):
            if r[k] is not None and r[k].tzinfo is not None:
                r[k] = r[k].replace(tzinfo=None)
        r["profile"] = profiles.get(r["source"], "other")
        r["class_id"] = _class_id(r, r["profile"])
    return snaps


def test_class_ids_match(spark, folder, python_rows):
    t = Tables(spark, folder)
    got = {r["id"]: r["class_id"] for r in N.assign_class_id(t.snapshots, t.profiles).collect()}
    want = {r["id"]: r["class_id"] for r in python_rows}
    assert got == want


def test_source_fill_overview_matches(spark, folder, python_rows):
    newest = {}
    for r in python_rows:
        best = newest.get(r["class_id"])
        if best is None or (r["scraped_at"], -r["id"]) > (best["scraped_at"], -best["id"]):
            newest[r["class_id"]] = r
    per = {}
    for r in newest.values():
        cap, spots = _recount(r, r["profile"])
        fill = spots * 100.0 / cap if cap not in (None, 0) and spots is not None else None
        per.setdefault(r["source"], []).append(fill)
    want = {}
    for source, fills in per.items():
        valid = [f for f in fills if f is not None]
        avg = sum(valid) / len(valid) if valid else 0.0
        full = sum(1 for f in valid if f >= 100) * 100.0 / len(valid) if valid else 0.0
        label = "Good" if avg > 75 else "Average" if avg > 50 else "Low"
        want[source] = (len(fills), round(avg, 6), round(full, 6), label)
    got = {
        r["source"]: (r["classes"], round(r["avg_fill"], 6), round(r["pct_full"], 6), r["label"])
        for r in overview.source_fill_overview(spark, folder).collect()
    }
    assert got == want
    assert all(not math.isnan(v[1]) for v in got.values())


def test_merge_outcomes_match(spark, folder, python_rows):
    from slotwise.plans import incremental as I
    from slotwise.sources.tables import SILVER

    runs = {r["run_id"] for r in pq.read_table(f"{folder}/scrape_runs.parquet").to_pylist()}
    log = pq.read_table(f"{folder}/merge_log.parquet").to_pylist()
    marks = [r["completed_at"] for r in log if r["status"] == "completed" and r["completed_at"] is not None]
    mark = max(marks).replace(tzinfo=None) if marks else None
    as_of = max(r["scraped_at"] for r in python_rows)
    lower = mark if mark is not None else as_of - dt.timedelta(hours=24)
    newest = {}
    for r in python_rows:
        if r["run_id"] in runs and lower < r["scraped_at"] <= as_of:
            best = newest.get(r["class_id"])
            if best is None or (r["scraped_at"], -r["id"]) > (best["scraped_at"], -best["id"]):
                newest[r["class_id"]] = r
    state = {}
    for s in pq.read_table(f"{folder}/silver_classes.parquet").to_pylist():
        state[s["class_id"]] = s
    sources = {r["source"] for r in newest.values()}
    actions = {}
    for cid in set(state) | set(newest):
        s = state.get(cid)
        if s is None:
            actions[cid] = "inserted"
        elif cid in newest:
            actions[cid] = "frozen" if s["is_past"] is True else "updated"
        else:
            start = s["start_ts"].replace(tzinfo=None) if s["start_ts"] is not None else None
            future = start is not None and start > as_of
            actions[cid] = "cancelled" if s["source"] in sources and future and not s["is_cancelled"] else "untouched"
    want = {k: sum(1 for a in actions.values() if a in v) for k, v in {
        "records_processed": ("inserted", "updated", "frozen"), "records_inserted": ("inserted",),
        "records_updated": ("updated",), "records_cancelled": ("cancelled",)}.items()}

    t = Tables(spark, folder)
    store = I.MergeStore(spark, tempfile.mkdtemp(prefix="run-"))
    store.seed(t.path(SILVER), t.log)
    row = I.run_incremental(store, t.snapshots, t.runs, t.profiles, as_of).first().asDict()
    assert {k: row[k] for k in want} == want
    published = {r["class_id"]: r for r in store.state().collect()}
    assert set(published) == set(actions)
    for cid, action in actions.items():
        if action in ("inserted", "updated"):
            assert published[cid]["source_snapshot_id"] == newest[cid]["id"]
        if action in ("frozen", "untouched"):
            assert published[cid]["is_cancelled"] == state[cid]["is_cancelled"]
        else:
            assert published[cid]["is_cancelled"] is (action == "cancelled")


def _newest_by_class(rows):
    newest = {}
    for r in rows:
        best = newest.get(r["class_id"])
        if best is None or (r["scraped_at"], -r["id"]) > (best["scraped_at"], -best["id"]):
            newest[r["class_id"]] = r
    return newest


def test_latest_per_class_matches(spark, folder, python_rows):
    from slotwise.operators import merge as M

    t = Tables(spark, folder)
    got = {r["class_id"]: r["id"] for r in M.latest_per_class(t.snapshots, t.profiles).collect()}
    assert got == {k: r["id"] for k, r in _newest_by_class(python_rows).items()}


def test_last_non_null_per_key_matches(spark, folder, python_rows):
    from slotwise.operators import merge as M

    cols = ["class_name", "instructor", "location", "capacity", "spots_available", "status", "url"]
    want = {}
    for r in sorted(python_rows, key=lambda r: (r["scraped_at"], -r["id"])):
        slot = want.setdefault(r["class_id"], {c: None for c in cols})
        for c in cols:
            if r[c] is not None:
                slot[c] = r[c]
    t = Tables(spark, folder)
    got = {r["class_id"]: {c: r[c] for c in cols} for r in M.last_non_null_per_key(t.snapshots, t.profiles).collect()}
    assert got == want


def test_normaliser_reproduces_stored_columns(spark, small):
    from pyspark.sql import functions as F

    t = Tables(spark, small)
    norm = N.normalize_items(t.snapshots, t.profiles).alias("n")
    stored = t.snapshots.dropDuplicates(["id"]).alias("s")
    joined = stored.join(norm, "id")
    for c in ["item_uid", "class_name", "instructor", "location", "start_ts", "end_ts", "capacity", "spots_available", "status", "url"]:
        assert joined.where(~F.col(f"s.{c}").eqNullSafe(F.col(f"n.{c}"))).count() == 0, c


def test_purge_counts_match(spark, folder):
    from slotwise.plans import ingest as G

    runs = pq.read_table(f"{folder}/scrape_runs.parquet").to_pylist()
    snaps = pq.read_table(f"{folder}/snapshots.parquet").to_pylist()
    pattern = runs[0]["run_id"][:2] + "%"

    def hit(rid):
        return rid is not None and rid.startswith(pattern[:-1])

    got = {r["table_name"]: (r["rows_deleted"], r["rows_kept"]) for r in G.purge_runs(spark, folder, pattern).collect()}
    assert got["scrape_runs"] == (sum(hit(r["run_id"]) for r in runs), sum(not hit(r["run_id"]) for r in runs))
    assert got["snapshots"] == (sum(hit(r["run_id"]) for r in snaps), sum(not hit(r["run_id"]) for r in snaps))
