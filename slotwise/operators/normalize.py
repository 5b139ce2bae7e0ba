"""Normalisation jobs: raw captured items to typed snapshot columns.

Every job parses ``raw`` once into a string map, derives narrow columns with
built-in expressions and only then removes repeated copies of a snapshot, so
the de-duplicating shuffle carries a handful of columns instead of the JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import counts as C
from slotwise.functions import times as TM
from slotwise.functions import identity as ID
from slotwise.functions.raw import details_array, first_alias, raw_map, resolved_fields
from slotwise.functions.text import nonempty
from slotwise.profiles import (
    CARD,
    CARD_ALIASES,
    DEFAULT_ALIASES,
    DUTCH_MONTHS,
    ENGLISH_MONTHS,
    GRID,
    GRID_DEFAULT_LOCATION,
    GRID_DEFAULT_NAME,
    LIST,
    MODAL,
    MODAL_DEFAULT_LOCATION,
    MODAL_DEFAULT_NAME,
    with_profile,
)

_M = "_m"
_D = "_details"


def with_raw(df: DataFrame) -> DataFrame:
    """Add the parsed raw map and grid details array as working columns."""
    return df.withColumn(_M, raw_map("raw")).withColumn(_D, details_array(F.col(_M)))


def drop_work(df: DataFrame) -> DataFrame:
    return df.drop(_M, _D)


def _ratio_field(m: Column, details: Column, grid: Column) -> Column:
    """The ratio text: a grid item's non-empty ``details[5]``, else the aliases."""
    positional = F.when(grid & (F.size(details) >= 6), nonempty(F.get(details, 5)))
    return F.coalesce(positional, first_alias(m, DEFAULT_ALIASES["ratio"]))


def resolve_aliases(snapshots: DataFrame, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Each logical field from the first alias key holding a value.

    One row per distinct snapshot id: ``id, uid, name, instructor, location,
    date, time, ratio, status, url``.
    """
    fields = resolved_fields(raw_map("raw"), aliases)
    out = snapshots.select("id", *[c.alias(k) for k, c in fields.items()])
    return out.dropDuplicates(["id"])


def normalized_columns(df: DataFrame) -> dict[str, Column]:
    """Typed snapshot columns of items with ``profile``, ``_m`` and ``_details``.

    Fields come from the default aliases; ``card`` prefers address and name;
    ``modal`` falls back to a default name and location; ``grid`` reads the
    positional details array when it has at least six entries.
    """
    m, det, profile = F.col(_M), F.col(_D), F.col("profile")
    base = resolved_fields(m)
    card = {k: first_alias(m, v) for k, v in CARD_ALIASES.items()}
    is_card, is_modal, is_grid = profile == CARD, profile == MODAL, profile == GRID
    long_details = is_grid & F.coalesce(F.size(det) >= 6, F.lit(False))

    name = (
        F.when(is_card, card["name"])
        .when(is_modal, F.coalesce(base["name"], F.lit(MODAL_DEFAULT_NAME)))
        .when(long_details, F.coalesce(nonempty(F.get(det, 0)), F.lit(GRID_DEFAULT_NAME)))
        .when(is_grid, F.lit(GRID_DEFAULT_NAME))
        .otherwise(base["name"])
    )
    location = (
        F.when(is_card, card["location"])
        .when(is_modal, F.coalesce(base["location"], F.lit(MODAL_DEFAULT_LOCATION)))
        .when(long_details, F.coalesce(nonempty(F.get(det, 4)), F.lit(GRID_DEFAULT_LOCATION)))
        .when(is_grid, F.lit(GRID_DEFAULT_LOCATION))
        .otherwise(base["location"])
    )
    instructor = (
        F.when(long_details, nonempty(F.get(det, 3)))
        .when(is_grid, F.lit(None).cast("string"))
        .otherwise(base["instructor"])
    )
    time = (
        F.when(long_details, nonempty(F.get(det, 1)))
        .when(is_grid, F.lit(None).cast("string"))
        .otherwise(base["time"])
    )
    ratio = _ratio_field(m, det, is_grid)
    return {
        "item_uid": base["uid"],
        "class_name": name,
        "instructor": instructor,
        "location": location,
        "_date": base["date"],
        "_time": time,
        "_ratio": ratio,
        "status": base["status"],
        "url": base["url"],
    }


NORMALIZED = ["item_uid", "class_name", "instructor", "location", "start_ts", "end_ts", "capacity", "spots_available", "status", "url"]


def with_normalized(df: DataFrame) -> DataFrame:
    """Add the typed snapshot columns to items carrying ``profile``, ``_m`` and
    ``_details``.  Fields are resolved in one projection and parsed in the
    next ones, so each text is extracted from the map once per row."""
    df = df.withColumns(normalized_columns(df))
    spots, capacity = C.parse_counts(F.col("_ratio"))
    for stage in TM.time_range_stages(F.col("_date"), F.col("_time")):
        df = df.withColumns(stage)
    df = df.withColumns({
        "start_ts": F.col("_tr_start"),
        "end_ts": F.col("_tr_end"),
        "capacity": capacity,
        "spots_available": spots,
    })
    return df.drop("_date", "_time", "_ratio", *TM.time_range_work_columns())


def normalize_items(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Raw items to the typed columns a first-pass normaliser stores.

    One row per distinct snapshot id: ``id, item_uid, class_name, instructor,
    location, start_ts, end_ts, capacity, spots_available, status, url``.
    """
    df = with_normalized(with_raw(with_profile(snapshots.select("id", "source", "raw"), profiles)))
    return df.select("id", *NORMALIZED).dropDuplicates(["id"])


def normalize_to_rows(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Captured items ``(source, raw, ...)`` to snapshot columns, keeping others."""
    df = with_normalized(with_raw(with_profile(items, profiles)))
    keep = [c for c in items.columns if c not in NORMALIZED]
    return df.select(*keep, *NORMALIZED)


def parse_counts(snapshots: DataFrame) -> DataFrame:
    """``id, ratio, spots_available, capacity`` for every distinct snapshot id."""
    df = with_raw(snapshots.select("id", "raw"))
    ratio = _ratio_field(F.col(_M), F.col(_D), F.lit(True))
    spots, capacity = C.parse_counts(ratio)
    return df.select("id", ratio.alias("ratio"), spots.alias("spots_available"), capacity.alias("capacity")).dropDuplicates(["id"])


def parse_counts_lenient(snapshots: DataFrame) -> DataFrame:
    """``id, ratio, count, capacity`` with each side of the ratio read on its own."""
    df = with_raw(snapshots.select("id", "raw"))
    ratio = _ratio_field(F.col(_M), F.col(_D), F.lit(True))
    count, capacity = C.parse_counts_lenient(ratio)
    return df.select("id", ratio.alias("ratio"), count.alias("count"), capacity.alias("capacity")).dropDuplicates(["id"])


def parse_time_ranges(snapshots: DataFrame) -> DataFrame:
    """``id, date, time, start_ts, end_ts`` from the aliased date and time."""
    m = raw_map("raw")
    df = snapshots.select(
        "id",
        first_alias(m, DEFAULT_ALIASES["date"]).alias("date"),
        first_alias(m, DEFAULT_ALIASES["time"]).alias("time"),
    )
    for stage in TM.time_range_stages(F.col("date"), F.col("time")):
        df = df.withColumns(stage)
    df = df.select("id", "date", "time", F.col("_tr_start").alias("start_ts"), F.col("_tr_end").alias("end_ts"))
    return df.dropDuplicates(["id"])


def _stored(df: DataFrame) -> dict[str, Column]:
    return {c: F.col(c) for c in df.columns}


def with_class_id(df: DataFrame) -> DataFrame:
    """Add ``class_id`` to rows carrying ``source``, ``profile``, ``raw``, ``_m``, ``_details``.

    The normalised identity values are one projection and the per-profile
    hash a second, which keeps each generated method small.
    """
    df = df.withColumn(ID.TEXT_KEYS, ID.text_keys(F.col("raw")))
    df = df.withColumns(ID.identity_values(F.col(_M), F.col(_D), _stored(df)))
    df = df.withColumn("class_id", ID.class_id_from_values(F.col("source"), F.col("profile")))
    return df.drop(ID.TEXT_KEYS, *ID.work_columns())


def assign_class_id(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """``id, source, class_id`` for every distinct snapshot id."""
    cols = ["id", "source", "raw", "class_name", "instructor", "location", "start_ts"]
    df = with_class_id(with_raw(with_profile(snapshots.select(*cols), profiles)))
    return df.select("id", "source", "class_id").dropDuplicates(["id"])


def with_enrichment(df: DataFrame, year: int | None = None, times: bool = True, counts: bool = True) -> DataFrame:
    """Fill missing times and counts from ``raw`` by profile (in place).

    ``year`` is the year given to dates that carry none; by default the year
    of each row's capture.
    """
    m, det, profile = F.col(_M), F.col(_D), F.col("profile")
    if times:
        y = F.lit(year) if year is not None else F.year("scraped_at")
        for stage in TM.enrich_time_stages(profile, m, det, y, F.col("start_ts")):
            df = df.withColumns(stage)
        fill = F.col("start_ts").isNull() & F.col("_enr_start").isNotNull()
        df = df.withColumns({
            "start_ts": F.when(fill, F.col("_enr_start")).otherwise(F.col("start_ts")),
            "end_ts": F.when(fill, F.col("_enr_end")).otherwise(F.col("end_ts")),
        }).drop(*TM.ENRICH_WORK_COLUMNS)
    if counts:
        for stage in C.enrich_count_stages(profile, m, det, F.col("capacity"), F.col("spots_available")):
            df = df.withColumns(stage)
        df = df.withColumns({"capacity": F.col("_ec_capacity"), "spots_available": F.col("_ec_spots")})
        df = df.drop(*C.ENRICH_COUNT_WORK_COLUMNS)
    return df


def enrich_times(snapshots: DataFrame, profiles: DataFrame, year: int | None = None) -> DataFrame:
    """``id, start_ts, end_ts`` with missing times re-derived from ``raw``."""
    df = with_raw(with_profile(snapshots.select("id", "source", "raw", "scraped_at", "start_ts", "end_ts"), profiles))
    df = with_enrichment(df.withColumns({"capacity": F.lit(1), "spots_available": F.lit(None)}), year, counts=False)
    return df.select("id", "start_ts", "end_ts").dropDuplicates(["id"])


def enrich_counts(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """``id, capacity, spots_available`` with missing counts re-read from ``raw``."""
    df = with_raw(with_profile(snapshots.select("id", "source", "raw", "capacity", "spots_available"), profiles))
    df = with_enrichment(df, times=False)
    return df.select("id", "capacity", "spots_available").dropDuplicates(["id"])


def observations(
    snapshots: DataFrame,
    profiles: DataFrame,
    enrich_times: bool = False,
    enrich_counts: bool = True,
    year: int | None = None,
    keep_raw: bool = False,
) -> DataFrame:
    """Snapshot rows with ``class_id`` and enriched times and counts.

    Repeated copies of a row are kept; callers that need one row per id remove
    them after narrowing their columns.
    """
    df = with_raw(with_profile(snapshots, profiles))
    df = with_class_id(df)
    df = with_enrichment(df, year, times=enrich_times, counts=enrich_counts)
    df = drop_work(df)
    return df if keep_raw else df.drop("raw")


def readable_key(snapshots: DataFrame) -> DataFrame:
    """``id, readable_key``: ``yyyy-MM-dd_HH:mm_<class_name>_<location>``.

    Built with ``concat`` so any null part makes the key null.
    """
    key = F.concat(
        F.date_format("start_ts", "yyyy-MM-dd"), F.lit("_"), F.date_format("start_ts", "HH:mm"), F.lit("_"),
        F.col("class_name"), F.lit("_"), F.col("location"),
    )
    return snapshots.select("id", key.alias("readable_key")).dropDuplicates(["id"])


def swap_day_month(snapshots: DataFrame) -> DataFrame:
    """``id, start_ts, swapped_ts`` with day and month exchanged where valid."""
    s = F.col("start_ts")
    swapped = TM.make_ts(F.year(s), F.dayofmonth(s), F.month(s), F.hour(s), F.minute(s))
    exact = swapped + (s - F.date_trunc("minute", s))
    out = F.when(F.dayofmonth(s) <= 12, exact).otherwise(s)
    return snapshots.where(s.isNotNull()).select("id", "start_ts", out.alias("swapped_ts")).dropDuplicates(["id"])


def _date_text(m: Column) -> Column:
    return F.coalesce(m.getItem("date"), m.getItem("start_date"))


def resolve_header_dates(snapshots: DataFrame, profiles: DataFrame, year: int | None = None) -> DataFrame:
    """List-layout group headers (``TODAY``, ``SATURDAY 10 MAY``) as ``dd/MM/yyyy``.

    ``id, header, date_text, resolved`` for list-profile sources.
    """
    df = with_profile(snapshots.select("id", "source", "raw", "scraped_at"), profiles).where(F.col("profile") == LIST)
    header = raw_map("raw").getItem("date")
    df = df.select("id", "scraped_at", header.alias("header"))
    y = F.lit(year) if year is not None else F.year("scraped_at")
    text, resolved = TM.header_date_text(F.col("header"), F.col("scraped_at"), y)
    return df.select("id", "header", text.alias("date_text"), resolved.alias("resolved")).dropDuplicates(["id"])


def resolve_localized_dates(snapshots: DataFrame, profiles: DataFrame, year: int | None = None, language: str = "nl") -> DataFrame:
    """Dutch dates such as ``zaterdag 17 mei`` as calendar dates.

    ``id, text, date`` for sources whose date language is ``language``.
    """
    langs = F.broadcast(profiles.select("source", "date_language")).where(F.col("date_language") == language)
    df = snapshots.select("id", "source", "raw", "scraped_at").join(langs.select("source"), "source", "left_semi")
    df = df.select("id", "scraped_at", raw_map("raw").getItem("date").alias("text"))
    y = F.lit(year) if year is not None else F.year("scraped_at")
    months = DUTCH_MONTHS if language == "nl" else ENGLISH_MONTHS
    date = F.to_date(TM.day_and_month_date(F.col("text"), months, y))
    return df.select("id", "text", date.alias("date")).dropDuplicates(["id"])


_ISO_DAY = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_ISO_STAMP = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]+)?$"


def repair_date_stages(text: Column, scraped_at: Column) -> list[dict[str, Column]]:
    """Projections yielding ``_rd_date``: the first success of ``TODAY``;
    ``yyyy-MM-dd``; an ISO timestamp's date; ``WEEKDAY D MONTH`` (full or
    three-letter English month) in the capture year."""
    c = F.col
    stage1 = {"_rd_t": F.upper(F.trim(text)), "_rd_year": F.year(scraped_at), "_rd_today": F.to_date(scraped_at)}
    words = F.split(c("_rd_t"), r"\s+")
    stage2 = {
        "_rd_iso": F.when(c("_rd_t").rlike(_ISO_DAY), F.try_to_date(c("_rd_t"), "yyyy-M-d")),
        "_rd_stamp": F.when(
            c("_rd_t").rlike(_ISO_STAMP),
            F.to_date(F.try_to_timestamp(F.replace(c("_rd_t"), F.lit("T"), F.lit(" ")), F.lit("yyyy-M-d H:m:s[.SSSSSS]"))),
        ),
        "_rd_day": F.when((F.size(words) == 3) & F.get(words, 0).rlike(f"^{TM.WEEKDAY}$"), F.get(words, 1)),
        "_rd_month": F.when(F.size(words) == 3, TM.month_number(F.get(words, 2), ENGLISH_MONTHS, allow_abbrev=True)),
    }
    day = F.when(c("_rd_day").rlike(r"^[0-9]{1,2}$"), c("_rd_day").try_cast("int"))
    named = F.to_date(TM.make_ts(c("_rd_year"), c("_rd_month"), day, F.lit(0), F.lit(0)))
    stage3 = {
        "_rd_date": F.when(c("_rd_t") == "TODAY", c("_rd_today")).otherwise(F.coalesce(c("_rd_iso"), c("_rd_stamp"), named)),
    }
    return [stage1, stage2, stage3]


REPAIR_WORK_COLUMNS = ["_rd_t", "_rd_year", "_rd_today", "_rd_iso", "_rd_stamp", "_rd_day", "_rd_month", "_rd_date"]


def with_repaired_date(df: DataFrame, text: str, scraped_at: str, name: str = "date") -> DataFrame:
    """Add ``name``: the date recovered from ``text`` by the fallback chain."""
    for stage in repair_date_stages(F.col(text), F.col(scraped_at)):
        df = df.withColumns(stage)
    return df.withColumn(name, F.col("_rd_date")).drop(*[c for c in REPAIR_WORK_COLUMNS if c != name])


def repair_dates(snapshots: DataFrame) -> DataFrame:
    """``id, text, date`` for rows whose date text survives the fallback chain."""
    df = snapshots.select("id", "scraped_at", _date_text(raw_map("raw")).alias("text"))
    out = with_repaired_date(df, "text", "scraped_at").select("id", "text", "date")
    return out.where(F.col("date").isNotNull()).dropDuplicates(["id"])
