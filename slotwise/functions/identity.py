"""Stable class identity across captures."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions.text import FALSY_TEXTS, nonempty, strip_if_needed, truthy_text
from slotwise.profiles import IDENTITY_KEYS, OTHER, PROFILES

# Snapshot columns that may stand in for an identity field missing from raw.
_STORED_FALLBACK = {"class_name", "instructor", "location", "start_ts", "status", "url", "item_uid"}


TEXT_KEYS = "_text_keys"


def text_keys(raw: Column) -> Column:
    """The identity fields whose value is a text, for items that hold a text like
    ``"0"``, which is easily taken for a missing value; null for all others."""
    is_text = lambda v: F.schema_of_variant(v) == "STRING"
    item = F.try_variant_get(F.try_parse_json(raw), "$", "map<string,variant>")
    places = F.transform(F.try_variant_get(item["details"], "$", "array<variant>"), lambda v, i: F.when(is_text(v), F.concat(F.lit("details["), i.cast("string"), F.lit("]"))))
    keys = F.map_keys(F.map_filter(item, lambda _, v: is_text(v)))
    doubtful = reduce(or_, [raw.contains(f'"{text}"') for text in FALSY_TEXTS])  # five plain searches take less than one pattern
    return F.when(doubtful, F.concat(keys, F.coalesce(places, F.array().cast("array<string>"))))


def _identity_value(key: str, m: Column, details: Column, stored: dict[str, Column]) -> Column:
    found = F.get(details, int(key[len("details["):-1])) if key.startswith("details[") else m.getItem(key)
    raw_value = truthy_text(found, F.coalesce(F.array_contains(TEXT_KEYS, key), F.lit(False)))
    fallback = None
    if key in stored:
        col = stored[key]
        if key == "start_ts":
            col = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
        fallback = nonempty(col)
    value = F.coalesce(raw_value, fallback) if fallback is not None else raw_value
    return strip_if_needed(F.lower(F.coalesce(value, F.lit("unknown"))))


def identity_keys() -> list[str]:
    """Every identity field used by some profile, each listed once."""
    seen: list[str] = []
    for p in PROFILES:
        seen.extend(k for k in IDENTITY_KEYS[p] if k not in seen)
    return seen


def identity_values(m: Column, details: Column, stored: dict[str, Column]) -> dict[str, Column]:
    """Normalised value of every identity field, keyed by working column name.

    The rows also carry ``text_keys``.  Each field is the raw value when truthy, else the stored snapshot column of
    that name, else ``unknown``; lower-cased and stripped.
    """
    stored = {k: v for k, v in stored.items() if k in _STORED_FALLBACK}
    return {_work_name(k): _identity_value(k, m, details, stored) for k in identity_keys()}


def _work_name(key: str) -> str:
    return "_id_" + key.replace("[", "_").replace("]", "")


def class_id_from_values(source: Column, profile: Column) -> Column:
    """``source:md5(...)`` over the profile's normalised identity values
    (the working columns of :func:`identity_values`), joined with ``|``."""
    keys_for = {p: F.concat_ws("|", *[F.col(_work_name(k)) for k in IDENTITY_KEYS[p]]) for p in PROFILES}
    key_string = keys_for[OTHER]
    for p in PROFILES:
        if p != OTHER:
            key_string = F.when(profile == p, keys_for[p]).otherwise(key_string)
    return F.concat(source, F.lit(":"), F.md5(key_string))


def work_columns() -> list[str]:
    return [_work_name(k) for k in identity_keys()]
