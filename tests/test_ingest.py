"""Capture files, captured pages, the fallback sink and the streams."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from slotwise.plans import ingest as G
from slotwise.plans.tables import Tables


def test_fallback_round_trip(spark, tiny):
    rows = Tables(spark, tiny).snapshots.select("source", "scraped_at", "raw")
    back = G.store_capture(spark, rows, None, tempfile.mkdtemp(prefix="run-") + "/fallback")
    assert {r["destination"] for r in back.collect()} == {"files"}
    def key(r):
        return r["source"], r["scraped_at"]

    assert sorted((key(r), json.dumps(json.loads(r["raw"]), sort_keys=True)) for r in back.collect()) == sorted(
        (key(r), json.dumps(json.loads(r["raw"]), sort_keys=True)) for r in rows.collect()
    )


# Made-up pages in each layout.
LIST_PAGE = (
    "<div class='ScheduleListGroup'><div class='ScheduleListGroup_date'>FRIDAY 4 APRIL</div>"
    "<div class='ScheduleListItem'><div class='ScheduleListItem_time'>09:00 - 09:55<br>55 min</div>"
    "<div class='ScheduleListItem_title'>Flow &amp; Core</div><div class='ScheduleListItem_location'>South</div>"
    "<div class='ScheduleListItem_participants'><span class='level-left'>4 / 5</span></div>"
    "<button class='SessionBookButton'>Book</button></div>"
    "<div class='ScheduleListItem'><div class='ScheduleListItem_time'>10:00 - 10:55</div>"
    "<div class='ScheduleListItem_title'>Bare</div></div></div>"
    "<div class='ScheduleListGroup'><div class='ScheduleListGroup_date'>TODAY</div>"
    "<div class='ScheduleListItem'><div class='ScheduleListItem_time'>11:00"
)
MODAL_PAGE = (
    "<div class='modal-content'><div class='modal-body'>Boek nu en ontvang korting!<br>donderdag 3 april<br>"
    "18:15 - 19:05<br>2 / 7<br>Mika<br>Core work<br>Sam<br>pilates flow<br>pilates extra</div></div>"
)
CARD_PAGE = (
    "<div class='ScheduleListItem is-bookable'>x<br>REFORM early<br>a<br>b<br>1 / 2<br>BOOK</div>"
    "<div class='ScheduleListGroup_header'>SATURDAY 10 MAY</div>"
    "<div class='ScheduleListItem'>08:00 - 08:50<br>REFORM 1<br>Sam<br>Dock 1<br>0 / 4<br>FULL</div>"
    "<div class='ScheduleListItem is-bookable'>09:00 - 09:50<br>REFORM 2<br>Sam<br>Dock 1<br>2 / 4<br>BOOK</div>"
    "<div class='ScheduleListItem is-bookable'>10:00 - 10:50<br>Mat<br>Sam<br>Dock 1<br>2 / 4<br>BOOK</div>"
)
GRID_PAGE = (
    "<div class='bs-week-card'>"
    "<div class='bs-week__cardMode__offerRow__item'><span>A</span><span>9:00</span><span>RESERVEER</span>"
    "<span>A</span><span>10:00</span><span>RESERVEER</span></div>"
    "<div class='bs-week__cardMode__offerRow__offer-wrapper'></div>"
    "<div class='bs-week__cardMode__offerRow__item'><span> B </span><span>WACHTLIJST</span></div>"
    "</div>"
)


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "p_list", LIST_PAGE), (2, "p_modal", MODAL_PAGE), (3, "p_card", CARD_PAGE), (4, "p_grid", GRID_PAGE)]
    return spark.createDataFrame(
        [(i, s, dt.datetime(2025, 5, 14, 10, 0), h) for i, s, h in rows], "page_id bigint, source string, scraped_at timestamp, html string"
    )


# A made-up page of the second list layout (book button inside a book column).
STUDIO_PAGE = (
    "<div class='ScheduleListGroup'><div class='ScheduleListGroup_date heading'>FRIDAY 4 APRIL</div>"
    "<div class='ScheduleListItem'><div class='ScheduleListItem_time'>09:00 - 09:55</div>"
    "<div class='ScheduleListItem_title'>Flow</div><div class='ScheduleListItem_location'><span>South</span><span>2 km</span></div>"
    "<button class='SessionBookButton'>Details</button>"
    "<div class='ScheduleListItem_bookColumn'><button class='SessionBookButton'>Book</button></div></div>"
    "<div class='ScheduleListItem'><div class='ScheduleListItem_time'>10:00 - 10:55</div></div></div>"
)
