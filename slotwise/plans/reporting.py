"""Report, occupancy and revenue jobs over a folder of tables.

Reports on the class state default ``as_of`` to the state's newest capture;
the dashboard window defaults to 90 days before and 30 days after it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import occupancy as D
from slotwise.operators import reports as R
from slotwise.plans.tables import Tables, history_as_of, state_as_of

# Search term of the default class search (matches the common class names).
DEFAULT_SEARCH_TERM = "flow"


def summary_by_source(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    t = Tables(spark, folder)
    return R.summary_by_source(t.silver, as_of or state_as_of(t))


def summary_overall(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    t = Tables(spark, folder)
    return R.summary_overall(t.silver, as_of or state_as_of(t))


def recent_merges(spark: SparkSession, folder: str, limit: int = 10, failed_only: bool = False) -> DataFrame:
    return R.recent_merges(Tables(spark, folder).log, limit, failed_only)


def upcoming_classes(spark: SparkSession, folder: str, as_of=None, hours: int = 24, limit: int = 20) -> DataFrame:
    t = Tables(spark, folder)
    return R.upcoming_classes(t.silver, as_of or state_as_of(t), hours, limit)


def availability_summary(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    t = Tables(spark, folder)
    return R.availability_summary(t.silver, as_of or state_as_of(t))


def classes_by_location_time(spark: SparkSession, folder: str, as_of=None, location: str | None = None) -> DataFrame:
    t = Tables(spark, folder)
    return R.classes_by_location_time(t.silver, as_of or state_as_of(t), location)


def search_classes(spark: SparkSession, folder: str, term: str = DEFAULT_SEARCH_TERM, as_of=None, limit: int = 50) -> DataFrame:
    t = Tables(spark, folder)
    return R.search_classes(t.silver, term, as_of or state_as_of(t), limit)


def upcoming_by_source(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    t = Tables(spark, folder)
    return R.upcoming_by_source(t.silver, as_of or state_as_of(t))


def popular_classes(spark: SparkSession, folder: str, as_of=None, days: int = 30) -> DataFrame:
    t = Tables(spark, folder)
    return R.popular_classes(t.silver, as_of or state_as_of(t), days)


def weekly_availability(spark: SparkSession, folder: str, as_of=None, weeks: int = 8) -> DataFrame:
    t = Tables(spark, folder)
    return R.weekly_availability(t.silver, as_of or state_as_of(t), weeks)


def peak_times(spark: SparkSession, folder: str, as_of=None, weeks: int = 4) -> DataFrame:
    t = Tables(spark, folder)
    return R.peak_times(t.silver, as_of or state_as_of(t), weeks)


def upcoming_from_bronze(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    t = Tables(spark, folder)
    return R.upcoming_from_bronze(t.snapshots, t.runs, as_of or history_as_of(t))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.run_history(t.snapshots, t.runs)


def item_history(spark: SparkSession, folder: str, uid: str | None = None) -> DataFrame:
    """History of one item; by default the most observed uid."""
    t = Tables(spark, folder)
    if uid is None:
        top = (
            t.snapshots.where(F.col("item_uid").isNotNull()).groupBy("item_uid").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("item_uid").asc()).limit(1).collect()
        )
        uid = top[0]["item_uid"] if top else ""
    return R.item_history(t.snapshots, uid)


def table_extent(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    t = Tables(spark, folder)
    return R.table_extent(t.snapshots, as_of or history_as_of(t))


def last_class_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return R.last_class_per_source(Tables(spark, folder).silver)


def _window(t: Tables, start, end) -> tuple[_dt.date, _dt.date]:
    if start is None or end is None:
        lo, hi = D.default_window(state_as_of(t))
        return start or lo, end or hi
    return start, end


def filter_classes(spark: SparkSession, folder: str, start=None, end=None, sources: list[str] | None = None) -> DataFrame:
    t = Tables(spark, folder)
    start, end = _window(t, start, end)
    return D.filter_classes(t.silver, start, end, sources)


def list_sources(spark: SparkSession, folder: str) -> DataFrame:
    return D.list_sources(Tables(spark, folder).silver)


def fill_percentage(spark: SparkSession, folder: str) -> DataFrame:
    return D.fill_percentage(Tables(spark, folder).silver)


def booking_metrics(spark: SparkSession, folder: str, start=None, end=None, sources: list[str] | None = None) -> DataFrame:
    return D.booking_metrics(filter_classes(spark, folder, start, end, sources))


def source_scorecard(spark: SparkSession, folder: str, start=None, end=None, sources: list[str] | None = None) -> DataFrame:
    t = Tables(spark, folder)
    chosen = D.list_sources(t.silver) if not sources else spark.createDataFrame([(s,) for s in sources], "source string")
    return D.source_scorecard(filter_classes(spark, folder, start, end, sources), chosen)


def daily_revenue(spark: SparkSession, folder: str, start=None, end=None, sources: list[str] | None = None, default_price: int = 25) -> DataFrame:
    t = Tables(spark, folder)
    return D.daily_revenue(filter_classes(spark, folder, start, end, sources), t.profiles, default_price)


def cumulative_revenue(spark: SparkSession, folder: str, start=None, end=None, sources: list[str] | None = None) -> DataFrame:
    return D.cumulative_revenue(daily_revenue(spark, folder, start, end, sources))


def fill_heatmap(spark: SparkSession, folder: str, start=None, end=None, sources: list[str] | None = None, source: str | None = None) -> DataFrame:
    return D.fill_heatmap(filter_classes(spark, folder, start, end, sources), source)


def slot_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return D.slot_heatmap(t.silver, t.profiles)


def flat_price_revenue(spark: SparkSession, folder: str, source: str | None = None, price: int | None = None) -> DataFrame:
    """One source's revenue; by default the source with the most classes."""
    t = Tables(spark, folder)
    if source is None:
        source = (
            t.silver.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("source").asc()).first()["source"]
        )
    return D.flat_price_revenue(t.silver, t.profiles, source, price)


def value_counts(spark: SparkSession, folder: str, column: str = "class_name") -> DataFrame:
    return D.value_counts(Tables(spark, folder).snapshots, column)


def date_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    return D.date_histogram(Tables(spark, folder).snapshots, bins)


def slice_observations(spark: SparkSession, folder: str, **conditions) -> DataFrame:
    """Drill-down into observations; without conditions, all of them."""
    return D.slice_observations(Tables(spark, folder).snapshots, **conditions)


def class_listing(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    return D.class_listing(Tables(spark, folder).silver, limit)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the reports above return with their default parameters.  ``as_of`` is
# the state's newest capture, as in the jobs.
# ---------------------------------------------------------------------------

_STATE_AS_OF = "(SELECT max(last_scraped_at) FROM silver_classes)"
_HISTORY_AS_OF = "(SELECT max(scraped_at) FROM snapshots)"
_ACTIVE = f"start_ts > {_STATE_AS_OF} AND NOT coalesce(is_cancelled, false)"

SUMMARY_BY_SOURCE_SQL = f"""
SELECT source, count(*) AS total,
       count(*) FILTER (WHERE is_cancelled) AS cancelled,
       count(*) FILTER (WHERE is_past) AS past,
       count(*) FILTER (WHERE start_ts > {_STATE_AS_OF}) AS future
FROM silver_classes GROUP BY source
"""

SUMMARY_OVERALL_SQL = f"""
SELECT count(*) AS total,
       count(*) FILTER (WHERE is_cancelled) AS cancelled,
       count(*) FILTER (WHERE is_past) AS past,
       count(*) FILTER (WHERE start_ts > {_STATE_AS_OF}) AS future,
       min(start_ts) AS earliest_start, max(start_ts) AS latest_start
FROM silver_classes
"""

RECENT_MERGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, id DESC) AS INTEGER) AS rank, *
FROM merge_log ORDER BY started_at DESC, id DESC LIMIT 10
"""

UPCOMING_CLASSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_ts, class_id) AS INTEGER) AS rank,
       class_id, source, class_name, instructor, location, start_ts, end_ts, capacity, spots_available
FROM silver_classes
WHERE {_ACTIVE} AND start_ts <= {_STATE_AS_OF} + INTERVAL 24 HOUR
ORDER BY start_ts, class_id LIMIT 20
"""

AVAILABILITY_SUMMARY_SQL = f"""
SELECT source, count(*) AS classes,
       avg(spots_available * 100.0 / capacity) AS avg_availability_pct,
       count(*) FILTER (WHERE spots_available = 0) AS fully_booked,
       count(*) FILTER (WHERE spots_available * 1.0 / capacity > 0.8) AS mostly_free
FROM silver_classes WHERE {_ACTIVE} AND capacity > 0 GROUP BY source
"""

CLASSES_BY_LOCATION_TIME_SQL = f"""
SELECT location, CAST(dayofweek(timezone('UTC', start_ts)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', start_ts)) AS INTEGER) AS hour, count(*) AS classes,
       avg(CASE WHEN capacity > 0 THEN spots_available * 100.0 / capacity END) AS avg_availability_pct
FROM silver_classes WHERE {_ACTIVE} GROUP BY ALL
"""

SEARCH_CLASSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_ts, class_id) AS INTEGER) AS rank,
       class_id, source, class_name, instructor, location, start_ts, is_cancelled
FROM silver_classes
WHERE start_ts >= {_STATE_AS_OF} - INTERVAL 168 HOUR
  AND (class_name ILIKE '%{DEFAULT_SEARCH_TERM}%' OR instructor ILIKE '%{DEFAULT_SEARCH_TERM}%'
       OR location ILIKE '%{DEFAULT_SEARCH_TERM}%')
ORDER BY start_ts, class_id LIMIT 50
"""

UPCOMING_BY_SOURCE_SQL = f"""
SELECT source, count(*) AS total, count(*) FILTER (WHERE {_ACTIVE}) AS active
FROM silver_classes GROUP BY source
"""

POPULAR_CLASSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, class_name ASC NULLS LAST, location ASC NULLS LAST) AS INTEGER) AS rank,
       class_name, location, count(*) AS occurrences,
       avg((capacity - spots_available) * 100.0 / capacity) AS avg_booking_rate_pct
FROM silver_classes
WHERE start_ts >= {_STATE_AS_OF} - INTERVAL 720 HOUR AND capacity > 0
GROUP BY class_name, location
"""

WEEKLY_AVAILABILITY_SQL = f"""
SELECT CAST(date_trunc('week', timezone('UTC', start_ts)) AS DATE) AS week, source, count(*) AS classes,
       avg(spots_available * 100.0 / capacity) AS avg_availability_pct
FROM silver_classes
WHERE start_ts >= {_STATE_AS_OF} - INTERVAL 1344 HOUR AND capacity > 0
GROUP BY ALL
"""

PEAK_TIMES_SQL = f"""
SELECT CAST(dayofweek(timezone('UTC', start_ts)) AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', start_ts)) AS INTEGER) AS hour, count(*) AS classes,
       avg((capacity - spots_available) * 100.0 / capacity) AS avg_booking_rate_pct
FROM silver_classes
WHERE start_ts >= {_STATE_AS_OF} - INTERVAL 672 HOUR AND capacity > 0
GROUP BY ALL
"""

LATEST_SCHEDULE_BODY = """
SELECT s.source, s.item_uid, s.start_ts, s.id, s.run_id, s.class_name, s.capacity, s.spots_available,
       s.status, s.scraped_at, r.started_at AS run_started_at
FROM snapshots s JOIN scrape_runs r USING (run_id)
QUALIFY row_number() OVER (PARTITION BY s.source, s.item_uid, s.start_ts ORDER BY r.started_at DESC, s.id) = 1
"""

UPCOMING_FROM_BRONZE_SQL = f"SELECT * FROM ({LATEST_SCHEDULE_BODY}) WHERE start_ts > {_HISTORY_AS_OF}"

RUN_HISTORY_SQL = """
SELECT r.source, r.started_at, count(*) AS runs, sum(n) AS snapshots
FROM (SELECT run_id, count(*) AS n FROM snapshots GROUP BY run_id) c JOIN scrape_runs r USING (run_id)
GROUP BY r.source, r.started_at
"""

TABLE_EXTENT_SQL = f"""
SELECT source, min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped, count(*) AS rows,
       count(*) FILTER (WHERE scraped_at > {_HISTORY_AS_OF} - INTERVAL 24 HOUR AND scraped_at <= {_HISTORY_AS_OF}) AS rows_last_day
FROM snapshots GROUP BY ROLLUP (source)
"""

LAST_CLASS_PER_SOURCE_SQL = """
SELECT source, class_id, class_name, location, start_ts, end_ts FROM silver_classes
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source ORDER BY start_ts DESC, class_id) = 1
"""

_FILTERED = f"""
SELECT class_id, source, class_name, instructor, location, start_ts, capacity, spots_available, status, is_cancelled
FROM silver_classes
WHERE start_ts >= CAST(CAST(timezone('UTC', {_STATE_AS_OF}) AS DATE) - INTERVAL 2160 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC'
  AND start_ts <= CAST(CAST(timezone('UTC', {_STATE_AS_OF}) AS DATE) + INTERVAL 720 HOUR AS TIMESTAMP) AT TIME ZONE 'UTC'
"""

FILTER_CLASSES_SQL = _FILTERED

LIST_SOURCES_SQL = """
SELECT source, CAST(row_number() OVER (ORDER BY source) AS INTEGER) AS rank
FROM (SELECT DISTINCT source FROM silver_classes WHERE lower(source) NOT LIKE '%test%')
"""

FILL_PERCENTAGE_SQL = """
SELECT class_id, CASE WHEN capacity <> 0 THEN spots_available * 100.0 / capacity END AS fill_pct FROM silver_classes
"""

_FILL = "CASE WHEN capacity <> 0 THEN spots_available * 100.0 / capacity END"

BOOKING_METRICS_SQL = f"""
SELECT count(*) AS total, coalesce(avg({_FILL}), 0.0) AS avg_fill,
       coalesce(count(*) FILTER (WHERE {_FILL} >= 100) * 100.0 / nullif(count({_FILL}), 0), 0.0) AS pct_full,
       coalesce(count(*) FILTER (WHERE is_cancelled) * 100.0 / nullif(count(*), 0), 0.0) AS pct_cancelled
FROM ({_FILTERED})
"""

SOURCE_SCORECARD_SQL = f"""
WITH per AS (
  SELECT source, count(*) AS total, coalesce(avg({_FILL}), 0.0) AS avg_fill,
         coalesce(count(*) FILTER (WHERE {_FILL} >= 100) * 100.0 / nullif(count({_FILL}), 0), 0.0) AS pct_full,
         coalesce(count(*) FILTER (WHERE is_cancelled) * 100.0 / nullif(count(*), 0), 0.0) AS pct_cancelled
  FROM ({_FILTERED}) GROUP BY source),
sources AS (SELECT DISTINCT source FROM silver_classes WHERE lower(source) NOT LIKE '%test%')
SELECT s.source, coalesce(total, 0) AS total, coalesce(avg_fill, 0.0) AS avg_fill,
       coalesce(pct_full, 0.0) AS pct_full, coalesce(pct_cancelled, 0.0) AS pct_cancelled,
       CASE WHEN coalesce(avg_fill, 0.0) > 75 THEN 'Good' WHEN coalesce(avg_fill, 0.0) > 50 THEN 'Average' ELSE 'Low' END AS label
FROM sources s LEFT JOIN per USING (source)
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(timezone('UTC', f.start_ts) AS DATE) AS date, f.source,
       CAST(sum(coalesce(f.spots_available, 0) * coalesce(p.price_eur, 25)) AS BIGINT) AS revenue
FROM ({_FILTERED}) f LEFT JOIN studio_profiles p USING (source)
GROUP BY ALL
"""

CUMULATIVE_REVENUE_SQL = f"""
SELECT date, revenue, CAST(sum(revenue) OVER (ORDER BY date) AS BIGINT) AS cumulative_revenue
FROM (SELECT date, CAST(sum(revenue) AS BIGINT) AS revenue FROM ({DAILY_REVENUE_SQL}) GROUP BY date)
"""

FILL_HEATMAP_SQL = (
    "WITH f AS (SELECT CAST(isodow(timezone('UTC', start_ts)) AS INTEGER) AS day_index, "
    f"hour(timezone('UTC', start_ts)) AS h, {_FILL} AS v FROM ({_FILTERED})), "
    "days AS (SELECT * FROM (VALUES (1,'Monday'),(2,'Tuesday'),(3,'Wednesday'),(4,'Thursday'),(5,'Friday'),"
    "(6,'Saturday'),(7,'Sunday')) t(day_index, weekday)) "
    "SELECT d.day_index, d.weekday, "
    + ", ".join(f"avg(v) FILTER (WHERE h = {h}) AS h{h:02d}" for h in range(24))
    + " FROM days d LEFT JOIN f USING (day_index) GROUP BY d.day_index, d.weekday"
)

SLOT_HEATMAP_SQL = """
WITH r AS (
  SELECT dayname(timezone('UTC', s.start_ts)) AS weekday, strftime(timezone('UTC', s.start_ts), '%H:%M') AS slot,
         CASE WHEN p.profile = 'modal' THEN round_even(s.spots_available::DOUBLE / s.capacity, 2)
              ELSE round_even(s.spots_available::DOUBLE / s.capacity, 1) END AS r
  FROM silver_classes s LEFT JOIN studio_profiles p USING (source)
  WHERE s.start_ts IS NOT NULL AND s.spots_available IS NOT NULL AND s.capacity IS NOT NULL AND s.capacity <> 0)
SELECT weekday, slot, count(*) AS rows, avg(r) AS avg_ratio FROM r WHERE r <> 0 GROUP BY weekday, slot
"""

VALUE_COUNTS_SQL = """
SELECT value, rows, CAST(row_number() OVER (ORDER BY rows DESC, value) AS INTEGER) AS rank
FROM (SELECT class_name AS value, count(*) AS rows FROM snapshots WHERE class_name IS NOT NULL GROUP BY class_name)
"""

SLICE_OBSERVATIONS_SQL = """
SELECT id, source, class_name, instructor, location, start_ts, capacity, spots_available, scraped_at
FROM snapshots
"""

ITEM_HISTORY_SQL = """
SELECT id, run_id, scraped_at, class_name, start_ts, capacity, spots_available, status FROM snapshots
WHERE item_uid = (SELECT item_uid FROM snapshots WHERE item_uid IS NOT NULL
                  GROUP BY item_uid ORDER BY count(*) DESC, item_uid LIMIT 1)
"""

CLASS_LISTING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_ts DESC NULLS LAST, class_id) AS INTEGER) AS rank,
       class_id, upper(source) AS source, class_name, coalesce(instructor, 'Unknown instructor') AS instructor,
       location, start_ts,
       CASE WHEN spots_available IS NOT NULL AND capacity IS NOT NULL
            THEN CAST(spots_available AS VARCHAR) || '/' || CAST(capacity AS VARCHAR) ELSE 'Unknown' END AS availability,
       CASE WHEN coalesce(is_cancelled, false) THEN 'Cancelled' ELSE status END AS status
FROM silver_classes ORDER BY start_ts DESC NULLS LAST, class_id LIMIT 100
"""

DATE_HISTOGRAM_SQL = """
WITH d AS (SELECT CAST(timezone('UTC', start_ts) AS DATE) AS d FROM snapshots WHERE start_ts IS NOT NULL),
b AS (SELECT min(d) AS lo, max(d) AS hi, (max(d) - min(d)) / 30.0 AS width FROM d),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least(CAST(floor((d.d - b.lo) / b.width) AS INTEGER), 29) END AS bin, count(*) AS rows
      FROM d, b GROUP BY 1)
SELECT CAST(r.bin AS INTEGER) AS bin, r.bin * coalesce((SELECT width FROM b), 0.0) AS bin_start_days, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM range(30) r(bin) LEFT JOIN c USING (bin)
"""
