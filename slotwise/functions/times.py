"""Date and time texts of captured items turned into timestamps.

All parsing is regular-expression matching plus ``try_make_timestamp`` so an
impossible date (31 February) gives null instead of failing the job, and the
whole thing stays inside generated JVM code.  Times are wall-clock times
labelled UTC, as the capture sites show them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import int_or_null, nonempty, strip, zfill2
from slotwise.profiles import DUTCH_MONTHS, ENGLISH_MONTHS, GRID, LIST, MODAL

# "yyyy-M-d H:m" as a strict date-time reader accepts it (one or two digit
# month, day, hour and minute; four digit year).
_ISO_DATE_TIME = (
    r"^([0-9]{4})-(1[0-2]|0[1-9]|[1-9])-(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])"
    r"\s+(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9])$"
)
# "d/M/yyyy" as a strict day-first reader accepts it.
_DAY_FIRST_DATE = r"^(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])/(1[0-2]|0[1-9]|[1-9])/([0-9]{4})$"
# A day number followed by a word, anywhere in the text ("zaterdag 17 mei").
_DAY_AND_WORD = r"(?U)(\d{1,2})\s+(\w+)"
_TWELVE_HOUR = r"(?i)^(1[0-2]|0[1-9]|[1-9]):([0-5][0-9]|[0-9])\s+(am|pm)$"
_TWENTY_FOUR_HOUR = r"^(2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9])$"
_HOUR_MINUTE_PAIR = r"^([^:]*):([^:]*)$"


EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def utc(value: _dt.datetime | str) -> _dt.datetime:
    """An aware UTC time; text and times without a zone are read as UTC."""
    value = value if isinstance(value, _dt.datetime) else _dt.datetime.fromisoformat(str(value))
    return value.astimezone(_dt.timezone.utc) if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)


def time_value(df: DataFrame, time: Column) -> _dt.datetime | None:
    """An aggregated timestamp of ``df`` as an aware UTC time.

    It travels as microseconds, so the time zone of the driver's machine does
    not shift it.
    """
    micros = df.agg(F.unix_micros(time).alias("t")).first()["t"]
    return None if micros is None else EPOCH + _dt.timedelta(microseconds=micros)


def _group_int(text: Column, pattern: str, idx: int) -> Column:
    return F.trim(F.regexp_extract(text, pattern, idx)).try_cast("int")


def make_ts(year: Column, month: Column, day: Column, hour: Column, minute: Column) -> Column:
    """Timestamp from parts; null when any part is null or the date is invalid."""
    return F.try_make_timestamp(year, month, day, hour, minute, F.lit(0))


def _iso_date_time(text: Column) -> Column:
    """Timestamp of a validated ``yyyy-M-d H:m`` text (one split, no re-matching)."""
    parts = F.split(F.trim(text), r"[-\s:]+", -1)
    y, mo, d, h, mi = (F.get(parts, i).try_cast("int") for i in range(5))
    return F.when(text.rlike(_ISO_DATE_TIME), make_ts(y, mo, d, h, mi))


def time_range_stages(date: Column, time: Column, prefix: str = "_tr_") -> list[dict[str, Column]]:
    """Projections turning a date text and a time (range) text into
    ``<prefix>start`` and ``<prefix>end``.

    The date is ``d/M/yyyy`` or ``yyyy-MM-dd``; the time ``H:mm`` or
    ``H:mm - H:mm``.  Each output is null on its own failure; there is no
    rollover past midnight.  Staging keeps every intermediate text computed
    once per row.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    stage1 = {prefix + "date": date, prefix + "time": time}
    parts = F.split(c("date"), "/", -1)
    day_first = F.concat(F.get(parts, 2), F.lit("-"), zfill2(F.get(parts, 1)), F.lit("-"), zfill2(F.get(parts, 0)))
    has_range = F.instr(c("time"), " - ") > 0
    stage2 = {
        prefix + "day": F.when(F.instr(c("date"), "/") > 0, F.when(F.size(parts) == 3, day_first)).otherwise(c("date")),
        prefix + "first": strip(F.when(has_range, F.substring_index(c("time"), " - ", 1)).otherwise(c("time"))),
        prefix + "second": F.when(has_range, strip(F.get(F.split(c("time"), " - ", -1), 1))),
        prefix + "valid": nonempty(c("date")).isNotNull() & nonempty(c("time")).isNotNull(),
    }
    stage3 = {
        prefix + "start": F.when(c("valid"), _iso_date_time(F.concat(c("day"), F.lit(" "), c("first")))),
        prefix + "end": F.when(c("valid"), _iso_date_time(F.concat(c("day"), F.lit(" "), c("second")))),
    }
    return [stage1, stage2, stage3]


def time_range_work_columns(prefix: str = "_tr_") -> list[str]:
    return [prefix + n for n in ["date", "time", "day", "first", "second", "valid", "start", "end"]]


def month_number(word: Column, months: list[str], allow_abbrev: bool = False) -> Column:
    """1-12 for a month name (any case); null for anything else.

    A literal map lookup, so the word is computed once per row.
    """
    pairs = []
    for i, name in enumerate(months, start=1):
        pairs += [F.lit(name), F.lit(i)]
        if allow_abbrev and name[:3] != name:
            pairs += [F.lit(name[:3]), F.lit(i)]
    return F.create_map(*pairs)[F.lower(word)]


def day_first_date(text: Column) -> Column:
    """Date of a strict ``d/M/yyyy`` text; null otherwise or if impossible."""
    d, mo, y = (_group_int(text, _DAY_FIRST_DATE, i) for i in range(1, 4))
    return F.when(text.rlike(_DAY_FIRST_DATE), make_ts(y, mo, d, F.lit(0), F.lit(0)))


def day_and_month_date(text: Column, months: list[str], year: Column) -> Column:
    """Midnight of the first "day month-name" pair in ``text`` in ``year``."""
    day = F.regexp_extract(text, _DAY_AND_WORD, 1).try_cast("int")
    month = month_number(F.regexp_extract(text, _DAY_AND_WORD, 2), months)
    return F.when(text.rlike(_DAY_AND_WORD), make_ts(year, month, day, F.lit(0), F.lit(0)))


def _hour_minute(part: Column) -> Column:
    h = int_or_null(F.regexp_extract(part, _HOUR_MINUTE_PAIR, 1))
    m = int_or_null(F.regexp_extract(part, _HOUR_MINUTE_PAIR, 2))
    return F.struct(h.alias("hour"), m.alias("minute"))


def grid_clock(text: Column) -> tuple[Column, Column]:
    """Hour and minute of ``h:mm AM/PM`` or, failing that, ``H:mm``."""
    h12 = _group_int(text, _TWELVE_HOUR, 1)
    m12 = _group_int(text, _TWELVE_HOUR, 2)
    pm = F.lower(F.regexp_extract(text, _TWELVE_HOUR, 3)) == "pm"
    h24 = _group_int(text, _TWENTY_FOUR_HOUR, 1)
    m24 = _group_int(text, _TWENTY_FOUR_HOUR, 2)
    is12 = text.rlike(_TWELVE_HOUR)
    is24 = text.rlike(_TWENTY_FOUR_HOUR)
    hour = F.when(is12, F.pmod(h12, F.lit(12)) + F.when(pm, 12).otherwise(0)).when(is24, h24)
    minute = F.when(is12, m12).when(is24, m24)
    return hour, minute


def enrich_time_stages(
    profile: Column,
    m: Column,
    details: Column,
    year: Column,
    stored: Column,
) -> list[dict[str, Column]]:
    """Projections that re-derive a start and end from the raw item by profile,
    for rows without a ``stored`` start; the texts of all others are not parsed.

    ``list``: ``d/M/yyyy`` or a day and full English month in ``year``, with an
    ``H:mm - H:mm`` time.  ``modal``: a day and Dutch month in ``year`` with a
    time range.  ``grid``: ``d/M/yyyy`` with ``details[1]`` in 12- or 24-hour
    form, ending 50 minutes later.  Each stage reads the working columns of
    the one before, so no generated method repeats a large sub-expression.
    The last stage yields ``_enr_start`` and ``_enr_end`` (null when the
    profile has no rule or parsing fails).
    """
    c = F.col
    stage1 = {
        "_enr_profile": profile,
        "_enr_date": F.when(stored.isNull(), nonempty(m.getItem("date"))),
        "_enr_time": F.when(stored.isNull(), nonempty(m.getItem("time"))),
        "_enr_clock": F.when(stored.isNull() & (F.size(details) > 1), F.get(details, 1)),
        "_enr_year": year,
    }
    stage2 = {
        "_enr_dfd": day_first_date(c("_enr_date")),
        "_enr_dm": F.when(
            c("_enr_profile") == LIST, day_and_month_date(c("_enr_date"), ENGLISH_MONTHS, c("_enr_year"))
        ).when(c("_enr_profile") == MODAL, day_and_month_date(c("_enr_date"), DUTCH_MONTHS, c("_enr_year"))),
        # transform() keeps this stage out of the method that Spark generates for its
        # neighbours; all in one, it is too long for the JVM to compile and runs several times slower.
        "_enr_parts": F.transform(F.split(c("_enr_time"), " - ", -1), _hour_minute),
    }
    begin, end = F.get(c("_enr_parts"), 0), F.get(c("_enr_parts"), 1)
    gh, gm = grid_clock(c("_enr_clock"))
    stage3 = {
        "_enr_day": F.when(c("_enr_profile") == LIST, F.coalesce(c("_enr_dfd"), c("_enr_dm")))
        .when(c("_enr_profile") == MODAL, c("_enr_dm"))
        .when(c("_enr_profile") == GRID, c("_enr_dfd")),
        "_enr_range": (F.instr(c("_enr_time"), " - ") > 0) & (F.size(c("_enr_parts")) == 2),
        "_enr_sh": F.when(c("_enr_profile") == GRID, gh).otherwise(begin["hour"]),
        "_enr_sm": F.when(c("_enr_profile") == GRID, gm).otherwise(begin["minute"]),
        "_enr_eh": end["hour"],
        "_enr_em": end["minute"],
    }
    stage4 = {
        "_enr_s": F.when(_valid_clock(c("_enr_sh"), c("_enr_sm")), _at(c("_enr_day"), c("_enr_sh"), c("_enr_sm"))),
        "_enr_e": F.when(_valid_clock(c("_enr_eh"), c("_enr_em")), _at(c("_enr_day"), c("_enr_eh"), c("_enr_em"))),
    }
    ranged = c("_enr_profile").isin(LIST, MODAL)
    ranged_ok = ranged & c("_enr_date").isNotNull() & c("_enr_time").isNotNull() & c("_enr_range")
    ranged_ok = ranged_ok & c("_enr_s").isNotNull() & c("_enr_e").isNotNull()
    stage5 = {
        "_enr_start": F.when(ranged_ok, c("_enr_s")).when(c("_enr_profile") == GRID, c("_enr_s")),
        "_enr_end": F.when(ranged_ok, c("_enr_e")).when(
            (c("_enr_profile") == GRID) & c("_enr_s").isNotNull(), c("_enr_s") + F.expr("INTERVAL 50 MINUTES")
        ),
    }
    return [stage1, stage2, stage3, stage4, stage5]


ENRICH_WORK_COLUMNS = [
    "_enr_profile", "_enr_date", "_enr_time", "_enr_clock", "_enr_year", "_enr_dfd", "_enr_dm", "_enr_parts",
    "_enr_day", "_enr_range", "_enr_sh", "_enr_sm", "_enr_eh", "_enr_em", "_enr_s", "_enr_e",
    "_enr_start", "_enr_end",
]


def _at(day_ts: Column, hour: Column, minute: Column) -> Column:
    return make_ts(F.year(day_ts), F.month(day_ts), F.dayofmonth(day_ts), hour, minute)


def _valid_clock(hour: Column, minute: Column) -> Column:
    return hour.between(0, 23) & minute.between(0, 59)


#: An English weekday, in full or as three letters.
WEEKDAY = r"(?:MON(?:DAY)?|TUE(?:SDAY)?|WED(?:NESDAY)?|THU(?:RSDAY)?|FRI(?:DAY)?|SAT(?:URDAY)?|SUN(?:DAY)?)"


def header_date_text(header: Column, scraped_at: Column, year: Column) -> tuple[Column, Column]:
    """Resolve a list-layout group header to ``dd/MM/yyyy`` text.

    ``TODAY`` is the capture date; ``WEEKDAY D MONTH`` takes a full or
    three-letter English month in ``year``; a ``d/M/yyyy`` header is kept.
    Returns ``(date_text, resolved)``; unresolved headers keep their text.
    """
    today = F.upper(strip(header)) == "TODAY"
    words = rf"(?i)^\s*{WEEKDAY}\s+(\d+)\s+(\S+)\s*$"
    day = F.regexp_extract(header, words, 1).try_cast("int")
    month = month_number(F.regexp_extract(header, words, 2), ENGLISH_MONTHS, allow_abbrev=True)
    named = F.when(header.rlike(words), make_ts(year, month, day, F.lit(0), F.lit(0)))
    kept = day_first_date(header).isNotNull()
    resolved_ts = F.when(today, scraped_at).otherwise(named)
    text = (
        F.when(today, F.date_format(scraped_at, "dd/MM/yyyy"))
        .when(kept, header)
        .when(named.isNotNull(), F.date_format(named, "dd/MM/yyyy"))
        .otherwise(header)
    )
    resolved = F.coalesce(today | kept | resolved_ts.isNotNull(), F.lit(False))
    return text, resolved
