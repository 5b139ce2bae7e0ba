"""Classes over time: every observation, its changes, how classes fill up, and
when full ones open again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators import normalize as N

STORED = ["id", "source", "run_id", "scraped_at", "raw", "class_name", "instructor", "location", "start_ts", "end_ts", "capacity", "spots_available"]
OBSERVATION_COLUMNS = ["id", "class_id", "source", "run_id", "scraped_at", "start_ts", "end_ts", "instructor", "capacity", "spots_available"]


def class_observations(snapshots: DataFrame, profiles: DataFrame, *more: Column) -> DataFrame:
    """One narrow row per snapshot id: class id, enriched times and counts, and
    ``more`` columns of the snapshots as stored."""
    obs = N.observations(snapshots.select(*STORED, F.struct(F.lit(1).alias("_"), *more).alias("_more")), profiles, enrich_times=True)
    return obs.select(*OBSERVATION_COLUMNS, "_more.*").drop("_").dropDuplicates(["id"])


def _by_capture() -> Window:
    return Window.partitionBy("class_id").orderBy("scraped_at", "id")


def class_changes(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per class and period in which free spots, capacity and status stay
    the same (null equals null).  A value that comes back starts a new version."""
    values = ["spots_available", "capacity", "status"]
    obs = N.observations(snapshots.select(*STORED, "status"), profiles)
    obs = obs.select("class_id", "id", "source", "scraped_at", *values).dropDuplicates(["id"])
    state = F.struct(*values)
    changed = F.row_number().over(_by_capture()).eqNullSafe(1) | ~state.eqNullSafe(F.lag(state).over(_by_capture()))
    obs = obs.withColumn("_new", changed.cast("int"))
    obs = obs.withColumn("version", F.sum("_new").over(_by_capture().rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    versions = obs.groupBy("class_id", "version").agg(
        F.max("source").alias("source"), F.min("scraped_at").alias("valid_from"), *[F.max(c).alias(c) for c in values], F.count(F.lit(1)).alias("observations")
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy("class_id").orderBy("version"))
    return versions.select("class_id", "version", "source", "valid_from", valid_to.alias("valid_to"), *values, "observations")


def booking_curve(observations: DataFrame) -> DataFrame:
    """Mean share of booked spots per source and number of days before the class.

    Each class counts once a day, by its newest observation of that day.
    """
    usable = observations.where(F.col("spots_available").isNotNull() & (F.col("capacity") > 0) & (F.col("scraped_at") < F.col("start_ts")))
    fill = (F.col("capacity").cast("double") - F.col("spots_available")) / F.col("capacity") * 100
    days = F.datediff(F.to_date("start_ts"), F.to_date("scraped_at"))
    daily = usable.groupBy("source", "class_id", days.alias("days_ahead")).agg(F.max_by(fill, F.struct("scraped_at", -F.col("id"))).alias("fill"))
    return daily.groupBy("source", "days_ahead").agg(F.count(F.lit(1)).alias("classes"), F.avg("fill").alias("mean_fill_pct"))


def reopened_spots(observations: DataFrame) -> DataFrame:
    """Observations of free spots in a coming class that was full just before,
    with ``full_since``, the start of that full series."""
    w = _by_capture()
    free: Column = F.col("spots_available") > 0
    df = observations.where(F.col("spots_available").isNotNull())
    df = df.withColumn("_was_free", F.lag(free).over(w))
    # A full series starts at a full observation that follows none or a free one.
    starts = F.when(~free & F.coalesce("_was_free", F.lit(True)), F.col("scraped_at"))
    df = df.withColumn("_starts", starts).withColumn("full_since", F.last("_starts", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    alerts = df.where(free & ~F.col("_was_free") & (F.col("start_ts") > F.col("scraped_at")))
    return alerts.select("id", "class_id", "source", "start_ts", "scraped_at", "spots_available", "full_since")
