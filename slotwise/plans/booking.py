"""Booking-trajectory and sell-out lead-time jobs over a folder of tables.

Each takes ``published``, the observations that loads have parsed already, and
then reads no snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import trajectories as T
from slotwise.plans.observations import ObservationStore, as_stored
from slotwise.plans.tables import Tables
from slotwise.session import materialize


def _obs(spark: SparkSession, folder: str, published: ObservationStore | None, enrich_times: bool = False) -> DataFrame:
    """The published observations; without them, those of the folder's history,
    computed once per job and checkpointed."""
    if published is not None:
        return published.observations() if enrich_times else as_stored(published.observations())
    t = Tables(spark, folder)
    return materialize(T.observation_table(t.snapshots, t.profiles, enrich_times))


def _kept(published: ObservationStore | None, max_points: int = 10) -> DataFrame | None:
    return None if published is None else published.newest_points(max_points)


def trajectories(spark: SparkSession, folder: str, max_points: int = 10, published: ObservationStore | None = None) -> DataFrame:
    return T.trajectories(_obs(spark, folder, published), max_points, _kept(published, max_points))


def most_observed_trajectories(
    spark: SparkSession, folder: str, max_points: int = 10, max_classes: int = 12, published: ObservationStore | None = None
) -> DataFrame:
    return T.most_observed(_obs(spark, folder, published), max_points, max_classes, _kept(published, max_points))


def trajectories_by_dimension(
    spark: SparkSession, folder: str, dimension: str = "instructor", values: list[str] | None = None, published: ObservationStore | None = None
) -> DataFrame:
    return T.trajectories_by_dimension(_obs(spark, folder, published), dimension, values, kept=_kept(published))


def trajectory_bands(spark: SparkSession, folder: str, max_points: int = 10, published: ObservationStore | None = None) -> DataFrame:
    return T.trajectory_bands(_obs(spark, folder, published), max_points, kept=_kept(published, max_points))


def trajectory_bands_approx(spark: SparkSession, folder: str, max_points: int = 10, published: ObservationStore | None = None) -> DataFrame:
    return T.trajectory_bands(_obs(spark, folder, published), max_points, approximate=True, kept=_kept(published, max_points))


def recent_trajectories(spark: SparkSession, folder: str, days: int = 3, limit: int = 15, published: ObservationStore | None = None) -> DataFrame:
    return T.recent_trajectories(_obs(spark, folder, published), days, limit, kept=_kept(published))


def popular_slot_trajectories(spark: SparkSession, folder: str, slots: int = 4, limit: int = 15, published: ObservationStore | None = None) -> DataFrame:
    return T.popular_slot_trajectories(_obs(spark, folder, published), slots, limit, kept=_kept(published))


def sellout_lead_time(
    spark: SparkSession, folder: str, count_means: str = "free", max_days: int = 30, published: ObservationStore | None = None
) -> DataFrame:
    return T.sellout_lead_time(_obs(spark, folder, published, enrich_times=True), count_means, max_days)


def lead_time_histogram(
    spark: SparkSession, folder: str, count_means: str = "free", max_days: int = 30, published: ObservationStore | None = None
) -> DataFrame:
    return T.lead_time_histogram(sellout_lead_time(spark, folder, count_means, max_days, published), max_days)


def lead_time_summary(
    spark: SparkSession, folder: str, sources: list[str] | None = None, count_means: str = "free", published: ObservationStore | None = None
) -> DataFrame:
    t = Tables(spark, folder)
    listed = t.profiles.select("source") if not sources else spark.createDataFrame([(s,) for s in sources], "source string")
    return T.lead_time_summary(sellout_lead_time(spark, folder, count_means, published=published), listed)


def full_observations(spark: SparkSession, folder: str, class_date=None) -> DataFrame:
    return T.full_observations(Tables(spark, folder).snapshots, class_date)


# Reference SQL (DuckDB, tables registered as views under their names).
FULL_OBSERVATIONS_SQL = """
SELECT id, source, class_name, instructor, start_ts, capacity, spots_available, scraped_at
FROM snapshots WHERE capacity IS NOT NULL AND spots_available = capacity
"""
