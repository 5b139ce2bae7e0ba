"""Availability ratios such as ``3 / 5`` turned into counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions.text import int_or_null
from slotwise.profiles import GRID, LIST, MODAL

_STRICT_RATIO = r"^([^/]*)/([^/]*)$"


def parse_counts(ratio: Column) -> tuple[Column, Column]:
    """``(spots_available, capacity)`` from ``3 / 5``, ``3/5`` or ``3 of 5``.

    Exactly two integer parts are required; otherwise both are null.
    """
    text = F.replace(ratio, F.lit(" of "), F.lit("/"))
    left = int_or_null(F.regexp_extract(text, _STRICT_RATIO, 1))
    right = int_or_null(F.regexp_extract(text, _STRICT_RATIO, 2))
    ok = text.rlike(_STRICT_RATIO) & left.isNotNull() & right.isNotNull()
    return F.when(ok, left), F.when(ok, right)


def parse_counts_lenient(ratio: Column) -> tuple[Column, Column]:
    """``(count, capacity)`` with each side of the ratio read on its own.

    White space is removed and ``of`` read as ``/``; the text is split at its
    first ``/``.  Without a ``/`` the whole text is the count.
    """
    text = F.replace(F.regexp_replace(ratio, r"\s+", ""), F.lit("of"), F.lit("/"))
    has_slash = F.instr(text, "/") > 0
    left = F.when(has_slash, F.substring_index(text, "/", 1)).otherwise(text)
    right = F.when(has_slash, F.regexp_extract(text, r"^[^/]*/(.*)$", 1))
    return _signed_int(left), _signed_int(right)


def _signed_int(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c).try_cast("int")


def enrich_count_stages(
    profile: Column,
    m: Column,
    details: Column,
    capacity: Column,
    spots: Column,
) -> list[dict[str, Column]]:
    """Projections re-reading counts from the raw ratio when capacity is null or 0.

    ``list`` uses ``availability`` and ``modal`` uses ``capacity``, both split
    at `` / ``; ``grid`` uses ``details[5]`` split at ``/``.  Capacity is taken
    first, so a ratio like ``x / 5`` sets capacity alone.  The last stage sets
    ``_ec_capacity`` and ``_ec_spots``; each text is derived once per row.
    """
    c = F.col
    stage1 = {
        "_ec_ratio": F.when(profile == LIST, m.getItem("availability"))
        .when(profile == MODAL, m.getItem("capacity"))
        .when(profile == GRID, F.get(details, 5)),
        "_ec_spaced": profile.isin(LIST, MODAL),
        "_ec_needs": capacity.isNull() | (capacity == 0),
        "_ec_capacity_in": capacity,
        "_ec_spots_in": spots,
    }
    stage2 = {
        "_ec_parts": F.when(
            c("_ec_needs") & F.coalesce(c("_ec_ratio") != "", F.lit(False)),
            F.when(
                c("_ec_spaced"),
                F.when(F.instr(c("_ec_ratio"), " / ") > 0, F.split(c("_ec_ratio"), " / ", -1)),
            ).otherwise(F.when(F.instr(c("_ec_ratio"), "/") > 0, F.split(c("_ec_ratio"), "/", -1))),
        ),
    }
    two = F.size(c("_ec_parts")) == 2
    stage3 = {
        "_ec_new_capacity": F.when(two, int_or_null(F.get(c("_ec_parts"), 1))),
        "_ec_new_spots": F.when(two, int_or_null(F.get(c("_ec_parts"), 0))),
    }
    cap_set = c("_ec_new_capacity").isNotNull()
    stage4 = {
        "_ec_capacity": F.when(cap_set, c("_ec_new_capacity")).otherwise(c("_ec_capacity_in")),
        "_ec_spots": F.when(cap_set & c("_ec_new_spots").isNotNull(), c("_ec_new_spots")).otherwise(c("_ec_spots_in")),
    }
    return [stage1, stage2, stage3, stage4]


ENRICH_COUNT_WORK_COLUMNS = [
    "_ec_ratio", "_ec_spaced", "_ec_needs", "_ec_capacity_in", "_ec_spots_in", "_ec_parts",
    "_ec_new_capacity", "_ec_new_spots", "_ec_capacity", "_ec_spots",
]
