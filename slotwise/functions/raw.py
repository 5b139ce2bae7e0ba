"""Access to raw captured items held as JSON text.

``raw`` is parsed once per row into a struct holding every key the jobs read
(as strings): string values keep their text and every other value (numbers,
booleans, nested arrays and objects) keeps its JSON text, which is what alias
resolution and identity hashing need.  Keys are matched exactly; keys no job
reads are skipped by the parser, and each field access is positional.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwise.functions.text import nonempty
from slotwise.profiles import CARD_ALIASES, DEFAULT_ALIASES, IDENTITY_KEYS, REQUIRED_FIELDS


def _known_keys() -> list[str]:
    keys: list[str] = []
    groups = [*DEFAULT_ALIASES.values(), *CARD_ALIASES.values(), *IDENTITY_KEYS.values()]
    groups += [fields for fields, _ in REQUIRED_FIELDS.values()]
    groups += [["availability", "capacity", "details", "week_day", "description", "scraped_at", "start_date", "date"]]
    for group in groups:
        for key in group:
            if not key.startswith("details[") and key not in keys:
                keys.append(key)
    return keys


RAW_KEYS = _known_keys()
RAW_TYPE = "struct<" + ",".join(f"`{k}`:string" for k in RAW_KEYS) + ">"


def raw_map(raw: Column | str = "raw") -> Column:
    """Parse a JSON object into a struct of the known keys; null for anything else."""
    c = F.col(raw) if isinstance(raw, str) else raw
    return F.from_json(c, RAW_TYPE)


def first_alias(m: Column, keys: list[str]) -> Column:
    """Value of the first key that is present and neither null nor ''."""
    return F.coalesce(*[nonempty(m.getItem(k)) for k in keys])


def details_array(m: Column) -> Column:
    """A grid item's positional ``details`` as ``array<string>`` (null if absent)."""
    return F.from_json(m.getItem("details"), "array<string>")


def resolved_fields(m: Column, aliases: dict[str, list[str]] | None = None) -> dict[str, Column]:
    """Every logical field resolved through its alias list."""
    aliases = {**DEFAULT_ALIASES, **(aliases or {})}
    return {field: first_alias(m, keys) for field, keys in aliases.items()}
