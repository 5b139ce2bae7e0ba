"""Occupancy and revenue tables behind the dashboard.

Here the stored count is read as *booked* spots: fill % is
``spots_available / capacity * 100`` (null when either is null or capacity is
0, not capped).  Every table is a filtered scan plus one aggregation; windows
only run over per-date results whose size is bounded by the calendar.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators.merge import ts_lit
from slotwise.operators.ranking import global_rank, top_ranked
from slotwise.profiles import DEFAULT_PRICE_EUR, ENGLISH_WEEKDAYS, FLAT_PRICE_BY_PROFILE, MODAL

FILTER_COLUMNS = ["class_id", "source", "class_name", "instructor", "location", "start_ts", "capacity", "spots_available", "status", "is_cancelled"]


def fill_pct() -> Column:
    return F.try_divide(F.col("spots_available").cast("double"), F.col("capacity")) * 100


def _day(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def default_window(as_of) -> tuple[_dt.date, _dt.date]:
    """The dashboard's default start-date window: 90 days back, 30 ahead."""
    day = _day(as_of)
    return day - _dt.timedelta(days=90), day + _dt.timedelta(days=30)


def filter_classes(silver: DataFrame, start, end, sources: list[str] | None = None) -> DataFrame:
    """Classes with ``start <= start_ts <= end`` (both at midnight) in ``sources``."""
    lo = ts_lit(_dt.datetime.combine(_day(start), _dt.time()))
    hi = ts_lit(_dt.datetime.combine(_day(end), _dt.time()))
    df = silver.where((F.col("start_ts") >= lo) & (F.col("start_ts") <= hi))
    if sources:
        df = df.where(F.col("source").isin(list(sources)))
    return df.select(*FILTER_COLUMNS)


def list_sources(silver: DataFrame) -> DataFrame:
    """Distinct non-test sources with their rank in string order."""
    df = silver.select("source").distinct().where(~F.lower(F.col("source")).contains("test"))
    return global_rank(df, [F.col("source").asc()]).select("source", "rank")


def fill_percentage(silver: DataFrame) -> DataFrame:
    return silver.select("class_id", fill_pct().alias("fill_pct"))


def _metrics() -> list[Column]:
    f = fill_pct()
    valid = F.count(f)
    return [
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.avg(f), F.lit(0.0)).alias("avg_fill"),
        F.coalesce(F.try_divide(F.count_if(f >= 100) * 100.0, valid), F.lit(0.0)).alias("pct_full"),
        F.coalesce(F.try_divide(F.count_if(F.col("is_cancelled")) * 100.0, F.count(F.lit(1))), F.lit(0.0)).alias("pct_cancelled"),
    ]


def booking_metrics(filtered: DataFrame) -> DataFrame:
    """Total, mean fill, % full and % cancelled of a class selection (zeros when empty)."""
    return filtered.agg(*_metrics())


def _label(avg: Column) -> Column:
    return F.when(avg > 75, "Good").when(avg > 50, "Average").otherwise("Low")


def source_scorecard(filtered: DataFrame, sources: DataFrame) -> DataFrame:
    """Booking metrics per selected source (zeros for sources without rows)."""
    per = filtered.groupBy("source").agg(*_metrics())
    out = sources.select("source").join(per, "source", "left").select(
        "source",
        F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["avg_fill", "pct_full", "pct_cancelled"]],
    )
    return out.withColumn("label", _label(F.col("avg_fill")))


def daily_revenue(filtered: DataFrame, profiles: DataFrame, default_price: int = DEFAULT_PRICE_EUR) -> DataFrame:
    """Booked spots times the source's price, per class date and source."""
    prices = F.broadcast(profiles.select("source", "price_eur"))
    df = filtered.join(prices, "source", "left")
    price = F.coalesce(F.col("price_eur"), F.lit(default_price)).cast("long")
    return df.groupBy(F.to_date("start_ts").alias("date"), "source").agg(
        F.sum(F.coalesce(F.col("spots_available"), F.lit(0)).cast("long") * price).alias("revenue")
    )


def cumulative_revenue(daily: DataFrame) -> DataFrame:
    """Revenue per date over all sources and its running total (dates as present)."""
    per_day = daily.groupBy("date").agg(F.sum("revenue").alias("revenue"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative_revenue", F.sum("revenue").over(w))


HOURS = list(range(24))


def fill_heatmap(filtered: DataFrame, source: str | None = None) -> DataFrame:
    """Mean fill % by weekday (Monday 1 .. Sunday 7) and hour, all seven rows."""
    df = filtered if source is None else filtered.where(F.col("source") == source)
    cells = (
        df.select((F.weekday("start_ts") + 1).alias("day_index"), F.hour("start_ts").alias("hour"), fill_pct().alias("f"))
        .groupBy("day_index").pivot("hour", HOURS).agg(F.avg("f"))
    )
    cells = cells.select("day_index", *[F.col(str(h)).alias(f"h{h:02d}") for h in HOURS])
    spark = filtered.sparkSession
    days = spark.createDataFrame([(i + 1, name) for i, name in enumerate(ENGLISH_WEEKDAYS)], "day_index int, weekday string")
    return days.join(cells, "day_index", "left").select("day_index", "weekday", *[f"h{h:02d}" for h in HOURS])


def slot_heatmap(silver: DataFrame, profiles: DataFrame) -> DataFrame:
    """Mean rounded fill ratio by weekday name and start-time text.

    Ratios round half-to-even to 2 decimals for modal sources and 1 otherwise;
    incomplete rows and zero ratios are dropped.
    """
    kinds = F.broadcast(profiles.select("source", "profile"))
    df = silver.where(
        F.col("start_ts").isNotNull() & F.col("spots_available").isNotNull() & F.col("capacity").isNotNull()
        & (F.col("capacity") != 0)
    ).join(kinds, "source", "left")
    ratio = F.col("spots_available").cast("double") / F.col("capacity")
    rounded = F.when(F.col("profile") == MODAL, F.bround(ratio, 2)).otherwise(F.bround(ratio, 1))
    df = df.select(F.date_format("start_ts", "EEEE").alias("weekday"), F.date_format("start_ts", "HH:mm").alias("slot"), rounded.alias("r"))
    return df.where(F.col("r") != 0).groupBy("weekday", "slot").agg(F.count(F.lit(1)).alias("rows"), F.avg("r").alias("avg_ratio"))


def flat_price_revenue(silver: DataFrame, profiles: DataFrame, source: str, price: int | None = None) -> DataFrame:
    """One source's revenue per class date at a flat price per booked spot,
    with weekday, running total and final total."""
    df = silver.where((F.col("source") == source) & F.col("start_ts").isNotNull())
    if price is None:
        kind = F.broadcast(profiles.select("source", "profile")).where(F.col("source") == source)
        df = df.join(kind, "source", "left")
        p = F.lit(DEFAULT_PRICE_EUR)
        for prof, amount in FLAT_PRICE_BY_PROFILE.items():
            p = F.when(F.col("profile") == prof, F.lit(amount)).otherwise(p)
    else:
        p = F.lit(price)
    per_day = df.groupBy(F.to_date("start_ts").alias("date")).agg(
        F.sum(F.coalesce(F.col("spots_available"), F.lit(0)).cast("long") * p.cast("long")).alias("revenue")
    )
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_day.withColumn("cumulative_revenue", F.sum("revenue").over(w))
    out = out.withColumn("total", F.sum("revenue").over(Window.partitionBy(F.lit(1))))
    return out.select("date", F.date_format("date", "EEEE").alias("weekday"), "revenue", "cumulative_revenue", "total")


def value_counts(snapshots: DataFrame, column: str = "class_name") -> DataFrame:
    """Frequency of every non-null value of a column, ranked."""
    counts = snapshots.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return global_rank(counts, [F.col("rows").desc(), F.col("value").asc()]).select("value", "rows", "rank")


def date_histogram(snapshots: DataFrame, bins: int = 30) -> DataFrame:
    """Observations per equal-width bin of class date, empty bins included.

    The date range is one small aggregate read back to the driver as two
    values; binning is then a plain expression and a grouped count.
    """
    d = F.to_date("start_ts")
    bounds = snapshots.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).first()
    spark = snapshots.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return all_bins.select("bin", (F.col("bin") * 0.0).alias("bin_start_days"), F.lit(0).cast("long").alias("rows"))
    span = (hi - lo).days
    width = span / bins
    offset = F.datediff(d, F.lit(lo)).cast("double")
    b = F.lit(0) if span == 0 else F.least(F.floor(offset / F.lit(width)).cast("int"), F.lit(bins - 1))
    counts = snapshots.where(F.col("start_ts").isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    return all_bins.join(counts, "bin", "left").select(
        "bin", (F.col("bin") * F.lit(width)).alias("bin_start_days"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


SLICE_COLUMNS = ["id", "source", "class_name", "instructor", "location", "start_ts", "capacity", "spots_available", "scraped_at"]


def slice_observations(
    snapshots: DataFrame,
    class_date=None,
    slot: str | None = None,
    instructor: str | None = None,
    location: str | None = None,
    ratio: str | None = None,
    before=None,
) -> DataFrame:
    """Observations matching every given condition (a null column never matches)."""
    df = snapshots
    if class_date is not None:
        df = df.where(F.to_date("start_ts") == F.lit(_day(class_date)))
    if slot is not None:
        df = df.where(F.date_format("start_ts", "HH:mm") == F.lit(slot))
    if instructor is not None:
        df = df.where(F.col("instructor") == F.lit(instructor))
    if location is not None:
        df = df.where(F.col("location") == F.lit(location))
    if ratio is not None:
        df = df.where(F.from_json("raw", "map<string,string>").getItem("availability") == F.lit(ratio))
    if before is not None:
        df = df.where(F.col("scraped_at") < ts_lit(before))
    return df.select(*SLICE_COLUMNS)


def class_listing(silver: DataFrame, limit: int = 100) -> DataFrame:
    """The newest classes as display rows."""
    availability = F.when(
        F.col("spots_available").isNotNull() & F.col("capacity").isNotNull(),
        F.concat(F.col("spots_available").cast("string"), F.lit("/"), F.col("capacity").cast("string")),
    ).otherwise(F.lit("Unknown"))
    df = silver.select(
        "class_id",
        F.upper("source").alias("source"),
        "class_name",
        F.coalesce(F.col("instructor"), F.lit("Unknown instructor")).alias("instructor"),
        "location",
        "start_ts",
        availability.alias("availability"),
        F.when(F.coalesce(F.col("is_cancelled"), F.lit(False)), F.lit("Cancelled")).otherwise(F.col("status")).alias("status"),
    )
    ranked = top_ranked(df, [F.col("start_ts").desc_nulls_last(), F.col("class_id").asc()], limit)
    return ranked.select("rank", "class_id", "source", "class_name", "instructor", "location", "start_ts", "availability", "status")
