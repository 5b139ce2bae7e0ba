"""Source profiles: how each page layout names and shapes its fields.

A source's profile (``list``, ``modal``, ``card``, ``grid`` or ``other``) comes
from the ``studio_profiles`` table; everything layout-specific is data here, so
jobs stay one plan per table instead of one code path per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST, MODAL, CARD, GRID, OTHER = "list", "modal", "card", "grid", "other"
PROFILES = (LIST, MODAL, CARD, GRID, OTHER)

# Alias keys tried in order for each logical field of a raw item.
DEFAULT_ALIASES = {
    "uid": ["id", "uid", "external_id", "slug"],
    "name": ["class_name", "title", "name", "type"],
    "instructor": ["instructor", "teacher"],
    "location": ["location", "studio", "address"],
    "date": ["date", "start_date"],
    "time": ["time", "start_time", "hour"],
    "ratio": ["availability", "available", "spots_available", "free_spots"],
    "status": ["status", "booking_status", "state"],
    "url": ["url", "link"],
}

# Card pages put the studio address and the class name first.
CARD_ALIASES = {
    "location": ["address", "location", "studio"],
    "name": ["name", "class_name", "title", "type"],
}

# Fallback texts the first-pass normaliser stores when a layout lacks a field.
MODAL_DEFAULT_NAME = "Group Class"
MODAL_DEFAULT_LOCATION = "Unknown Location"
GRID_DEFAULT_NAME = "ROW Class"
GRID_DEFAULT_LOCATION = "ROW Studio"
LIST_DEFAULT_LOCATION = "Location not specified"
LIST_DEFAULT_AVAILABILITY = "Not specified"
LIST_DEFAULT_BOOKING_STATUS = "Unknown"

# Fields that identify one class across captures, per profile.  ``details[i]``
# is element i of a grid item's positional details array.
IDENTITY_KEYS = {
    LIST: ["date", "time", "class_name", "location"],
    MODAL: ["date", "time", "instructor", "description"],
    CARD: ["name", "date", "hour", "address", "instructor"],
    GRID: ["date", "details[0]", "details[1]", "details[3]", "details[4]"],
    OTHER: ["class_name", "start_ts", "location"],
}

# Required raw fields reported by the missing-field audit; card pages treat an
# empty string as missing, grid pages only an absent or null value.
REQUIRED_FIELDS = {
    CARD: (["name", "date", "hour", "address", "instructor", "availability"], True),
    GRID: (["status", "details", "week_day"], False),
}

# Price per booked spot when a studio has no price of its own.
DEFAULT_PRICE_EUR = 25
# Flat prices per booked spot used by the single-source revenue view.
FLAT_PRICE_BY_PROFILE = {CARD: 19, MODAL: 22, LIST: 25}

# Month and weekday names, in calendar order (January first, Monday first).
ENGLISH_MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
DUTCH_MONTHS = [
    "januari", "februari", "maart", "april", "mei", "juni",
    "juli", "augustus", "september", "oktober", "november", "december",
]
ENGLISH_WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
DUTCH_WEEKDAYS = ["Maandag", "Dinsdag", "Woensdag", "Donderdag", "Vrijdag", "Zaterdag", "Zondag"]

# Grid pages end each class's token run with one of these booking labels.
GRID_TERMINATORS = ["RESERVEER", "WACHTLIJST", "BINNENKORT BESCHIKBAAR"]
# Promotional lines dropped from class modals, matched case-insensitively.
MODAL_STOP_PHRASES = ["Boek nu", "Nieuw:", "Volg ons"]
# Words that mark a modal line as a class description rather than a name.
MODAL_CLASS_KEYWORDS = ["pilates", "reformer", "class"]
# Card pages list only classes whose text holds this keyword.
CARD_KEYWORD = "REFORM"
# Capture size limit of modal sources.
MODAL_CAPTURE_CAP = 100


def with_profile(df: DataFrame, profiles: DataFrame, broadcast: bool = True) -> DataFrame:
    """Attach each row's profile (``other`` when its source has none).

    The profile table has one row per studio (it does not grow with the
    data), so it is broadcast and the lookup never shuffles the large side.
    """
    lookup = profiles.select("source", F.col("profile").alias("_profile"))
    if broadcast:
        lookup = F.broadcast(lookup)
    return (
        df.join(lookup, "source", "left")
        .withColumn("profile", F.coalesce(F.col("_profile"), F.lit(OTHER)))
        .drop("_profile")
    )
