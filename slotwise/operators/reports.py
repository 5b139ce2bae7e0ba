"""Reports over the class state and the snapshot history.

"Active" means ``start_ts > as_of`` and not cancelled (a null flag counts as
not cancelled).  Availability % reads the stored count as free spots:
``spots_available / capacity * 100``; booking rate is its complement.
All reports are single aggregations with partial (map-side) aggregation;
ranked outputs use a total order so ties are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators.merge import latest_schedule, ts_lit
from slotwise.operators.ranking import global_rank, top_ranked


def _active(as_of: Column) -> Column:
    return (F.col("start_ts") > as_of) & ~F.coalesce(F.col("is_cancelled"), F.lit(False))


def _availability_pct() -> Column:
    return F.try_divide(F.col("spots_available").cast("double"), F.col("capacity")) * 100


def _booking_rate_pct() -> Column:
    return F.try_divide((F.col("capacity") - F.col("spots_available")).cast("double"), F.col("capacity")) * 100


_top = top_ranked


def summary_by_source(silver: DataFrame, as_of) -> DataFrame:
    """Per source: total, cancelled, past (stored flag) and future classes."""
    now = ts_lit(as_of)
    return silver.groupBy("source").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_cancelled")).alias("cancelled"),
        F.count_if(F.col("is_past")).alias("past"),
        F.count_if(F.col("start_ts") > now).alias("future"),
    )


def summary_overall(silver: DataFrame, as_of) -> DataFrame:
    """The same counts over all sources plus the earliest and latest start."""
    now = ts_lit(as_of)
    return silver.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_cancelled")).alias("cancelled"),
        F.count_if(F.col("is_past")).alias("past"),
        F.count_if(F.col("start_ts") > now).alias("future"),
        F.min("start_ts").alias("earliest_start"),
        F.max("start_ts").alias("latest_start"),
    )


def recent_merges(log: DataFrame, limit: int = 10, failed_only: bool = False) -> DataFrame:
    """The newest merge-log rows (optionally failures only) with a rank."""
    df = log.where(F.col("status") == "failed") if failed_only else log
    ranked = _top(df, [F.col("started_at").desc(), F.col("id").desc()], limit)
    return ranked.select("rank", *log.columns)


def upcoming_classes(silver: DataFrame, as_of, hours: int = 24, limit: int = 20) -> DataFrame:
    """Active classes starting within ``hours`` after ``as_of``, soonest first."""
    now = ts_lit(as_of)
    df = silver.where(_active(now) & (F.col("start_ts") <= now + F.make_dt_interval(hours=F.lit(hours))))
    cols = ["class_id", "source", "class_name", "instructor", "location", "start_ts", "end_ts", "capacity", "spots_available"]
    return _top(df.select(*cols), [F.col("start_ts").asc(), F.col("class_id").asc()], limit).select("rank", *cols)


def availability_summary(silver: DataFrame, as_of) -> DataFrame:
    """Per source over active classes with capacity: mean availability %,
    fully booked and mostly free counts."""
    now = ts_lit(as_of)
    df = silver.where(_active(now) & (F.col("capacity") > 0))
    return df.groupBy("source").agg(
        F.count(F.lit(1)).alias("classes"),
        F.avg(_availability_pct()).alias("avg_availability_pct"),
        F.count_if(F.col("spots_available") == 0).alias("fully_booked"),
        F.count_if(F.try_divide(F.col("spots_available").cast("double"), F.col("capacity")) > 0.8).alias("mostly_free"),
    )


def classes_by_location_time(silver: DataFrame, as_of, location: str | None = None) -> DataFrame:
    """Active classes and mean availability by location, weekday (Sunday 0) and hour."""
    now = ts_lit(as_of)
    df = silver.where(_active(now))
    if location is not None:
        df = df.where(F.lower(F.col("location")).contains(location.lower()))
    pct = F.when(F.col("capacity") > 0, _availability_pct())
    return (
        df.groupBy("location", (F.dayofweek("start_ts") - 1).alias("weekday"), F.hour("start_ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("classes"), F.avg(pct).alias("avg_availability_pct"))
    )


def search_classes(silver: DataFrame, term: str, as_of, limit: int = 50) -> DataFrame:
    """Classes whose name, instructor or location is LIKE ``%term%`` (any case),
    starting from a week before ``as_of``; cancelled ones included."""
    now = ts_lit(as_of)
    pattern = f"%{term}%"
    hit = F.col("class_name").ilike(pattern) | F.col("instructor").ilike(pattern) | F.col("location").ilike(pattern)
    df = silver.where((F.col("start_ts") >= now - F.expr("INTERVAL 7 DAYS")) & F.coalesce(hit, F.lit(False)))
    cols = ["class_id", "source", "class_name", "instructor", "location", "start_ts", "is_cancelled"]
    return _top(df.select(*cols), [F.col("start_ts").asc(), F.col("class_id").asc()], limit).select("rank", *cols)


def upcoming_by_source(silver: DataFrame, as_of) -> DataFrame:
    """Per source: all classes and the active upcoming ones."""
    now = ts_lit(as_of)
    return silver.groupBy("source").agg(F.count(F.lit(1)).alias("total"), F.count_if(_active(now)).alias("active"))


def popular_classes(silver: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Class names per location ranked by recent occurrences, with mean booking rate."""
    now = ts_lit(as_of)
    df = silver.where((F.col("start_ts") >= now - F.make_dt_interval(days=F.lit(days))) & (F.col("capacity") > 0))
    agg = df.groupBy("class_name", "location").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.avg(_booking_rate_pct()).alias("avg_booking_rate_pct"),
    )
    order = [F.col("occurrences").desc(), F.col("class_name").asc_nulls_last(), F.col("location").asc_nulls_last()]
    return global_rank(agg, order).select("rank", "class_name", "location", "occurrences", "avg_booking_rate_pct")


def weekly_availability(silver: DataFrame, as_of, weeks: int = 8) -> DataFrame:
    """Mean availability % per Monday-based week and source (no upper bound)."""
    now = ts_lit(as_of)
    df = silver.where((F.col("start_ts") >= now - F.make_dt_interval(days=F.lit(weeks * 7))) & (F.col("capacity") > 0))
    return df.groupBy(F.to_date(F.date_trunc("week", "start_ts")).alias("week"), "source").agg(
        F.count(F.lit(1)).alias("classes"), F.avg(_availability_pct()).alias("avg_availability_pct")
    )


def peak_times(silver: DataFrame, as_of, weeks: int = 4) -> DataFrame:
    """Class counts and mean booking rate by weekday (Sunday 0) and hour."""
    now = ts_lit(as_of)
    df = silver.where((F.col("start_ts") >= now - F.make_dt_interval(days=F.lit(weeks * 7))) & (F.col("capacity") > 0))
    return df.groupBy((F.dayofweek("start_ts") - 1).alias("weekday"), F.hour("start_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("classes"), F.avg(_booking_rate_pct()).alias("avg_booking_rate_pct")
    )


def upcoming_from_bronze(snapshots: DataFrame, runs: DataFrame, as_of) -> DataFrame:
    """Rows of the latest schedule that start after ``as_of``."""
    return latest_schedule(snapshots, runs).where(F.col("start_ts") > ts_lit(as_of))


def run_history(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Snapshots stored per source and run start (runs without rows vanish)."""
    per_run = snapshots.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_run.join(runs.select("run_id", "source", "started_at"), "run_id", "inner")
        .groupBy("source", "started_at")
        .agg(F.count(F.lit(1)).alias("runs"), F.sum("n").alias("snapshots"))
    )


def item_history(snapshots: DataFrame, uid: str) -> DataFrame:
    """Every observation of one item uid (a filter pushed to the scan)."""
    return snapshots.where(F.col("item_uid") == F.lit(uid)).select(
        "id", "run_id", "scraped_at", "class_name", "start_ts", "capacity", "spots_available", "status"
    )


def table_extent(snapshots: DataFrame, as_of) -> DataFrame:
    """First and last capture, rows and rows of the last day, per source and overall.

    One pass with ``rollup``: the grand-total row has a null source.
    """
    now = ts_lit(as_of)
    last_day = (F.col("scraped_at") > now - F.expr("INTERVAL 24 HOURS")) & (F.col("scraped_at") <= now)
    return snapshots.rollup("source").agg(
        F.min("scraped_at").alias("first_scraped"),
        F.max("scraped_at").alias("last_scraped"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(last_day).alias("rows_last_day"),
    )


def last_class_per_source(silver: DataFrame) -> DataFrame:
    """The latest-starting class of each source among those with start and end."""
    df = silver.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull())
    w = Window.partitionBy("source").orderBy(F.col("start_ts").desc(), F.col("class_id").asc())
    cols = ["source", "class_id", "class_name", "location", "start_ts", "end_ts"]
    return df.select(*cols).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(*cols)
