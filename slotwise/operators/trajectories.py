"""Booking trajectories and sell-out lead times from the observation history.

A trajectory is a class's last observations of its count over capture time.
All series are built with one window over ``class_id`` (one shuffle of a few
narrow columns); class selections (most observed, recent, popular slots) are
bounded top-k lists broadcast back as semi-joins.  Identical repeated rows of
one snapshot share a rank, so they count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.operators import normalize as N
from slotwise.operators.ranking import top_ranked

TRAJECTORY_COLUMNS = ["class_id", "offset", "id", "scraped_at", "spots_available", "capacity"]


def observation_table(snapshots: DataFrame, profiles: DataFrame, enrich_times: bool = False) -> DataFrame:
    """Narrow observations: class id, capture, counts (enriched) and start."""
    cols = ["id", "source", "raw", "scraped_at", "class_name", "instructor", "location", "start_ts", "end_ts", "capacity", "spots_available"]
    obs = N.observations(snapshots.select(*cols), profiles, enrich_times=enrich_times, enrich_counts=True)
    return obs.select("class_id", "id", "source", "scraped_at", "instructor", "start_ts", "capacity", "spots_available")


def _newest(obs: DataFrame, max_points: int) -> DataFrame:
    """The newest observations of each class with their offset, copies once."""
    newest_first = Window.partitionBy("class_id").orderBy(F.col("scraped_at").desc(), F.col("id").desc())
    df = obs.withColumn("_pos", F.dense_rank().over(newest_first)).where(F.col("_pos") <= max_points)
    return df.withColumn("offset", (F.lit(1) - F.col("_pos")).cast("int")).drop("_pos").dropDuplicates(["class_id", "offset"])


def series(obs: DataFrame, max_points: int = 10) -> DataFrame:
    """Every observation with its offset (0 newest) and its class's count of
    distinct observations, limited to the newest ``max_points`` per class.

    The rank filter lets Spark keep only ``max_points`` rows per class and map
    task before the shuffle; the per-class count is a partial aggregation
    joined back, so even a very hot class never lands whole in one task.
    """
    counts = obs.groupBy("class_id").agg(F.count_distinct("id").alias("n_obs"))
    return _newest(obs, max_points).join(counts, "class_id")


POINT = "struct<scraped_at:timestamp,id:bigint,spots_available:int,capacity:int,start_ts:timestamp,instructor:string>"
SERIES_SCHEMA = f"class_id string, source string, points array<{POINT}>"


def newest_points(obs: DataFrame, points: int = 10) -> DataFrame:
    """``class_id, source, points``: the newest observations of each class, newest
    first.  Such rows of several loads combine to those of all their
    observations (``combined_points``), so they can be kept as a table."""
    point = F.struct(*[F.col(name) for name in ("scraped_at", "id", "spots_available", "capacity", "start_ts", "instructor")])
    newest = _newest(obs, points).groupBy("class_id").agg(F.min("source").alias("source"), F.sort_array(F.collect_list(point), asc=False).alias("points"))
    return newest.select("class_id", "source", F.col("points").cast(f"array<{POINT}>"))


def combined_points(held: DataFrame, more: DataFrame, points: int = 10) -> DataFrame:
    """One row per class with the newest points of both tables; a point in both
    counts once."""
    together = held.unionByName(more).groupBy("class_id").agg(F.min("source").alias("source"), F.flatten(F.collect_list("points")).alias("points"))
    return together.withColumn("points", F.slice(F.sort_array(F.array_distinct("points"), asc=False), 1, points))


def trajectories(obs: DataFrame | None, max_points: int = 10, kept: DataFrame | None = None) -> DataFrame:
    """Last ``max_points`` observations of classes seen at least twice.

    All trajectory reports read ``kept``, a table of ``newest_points``, where one
    with enough points is given, and derive the points from ``obs`` otherwise.
    """
    if kept is None:
        return series(obs, max_points).where(F.col("n_obs") >= 2).select(*TRAJECTORY_COLUMNS)
    points = kept.where(F.size("points") >= 2).select("class_id", F.posexplode(F.slice("points", 1, max_points)).alias("at", "p"))
    return points.select("class_id", (-F.col("at")).alias("offset"), "p.id", "p.scraped_at", "p.spots_available", "p.capacity")


def _class_facts(obs: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Per class: whether it was seen ``again``, and the start and instructor of
    its newest observation."""
    if kept is not None:
        newest = F.get("points", F.lit(0))
        return kept.select(
            "class_id", (F.size("points") >= 2).alias("again"), newest["start_ts"].alias("newest_start"), newest["instructor"].alias("newest_instructor"))
    newest = F.max_by(F.col("start_ts"), F.struct(F.col("scraped_at"), F.col("id")))
    newest_instr = F.max_by(F.col("instructor"), F.struct(F.col("scraped_at"), F.col("id")))
    return obs.groupBy("class_id").agg(
        (F.count_distinct("id") >= 2).alias("again"), newest.alias("newest_start"), newest_instr.alias("newest_instructor")
    )


def _of_classes(chosen: DataFrame, obs: DataFrame, max_points: int, kept: DataFrame | None) -> DataFrame:
    """Trajectories of the ``chosen`` classes."""
    only = lambda df: None if df is None else df.join(chosen.select("class_id"), "class_id", "left_semi")
    return trajectories(only(obs), max_points, only(kept))


def most_observed(obs: DataFrame, max_points: int = 10, max_classes: int = 12, kept: DataFrame | None = None) -> DataFrame:
    """Trajectories of the ``max_classes`` classes observed most often."""
    counts = obs.groupBy("class_id").agg(F.count_distinct("id").alias("n_obs")).where(F.col("n_obs") >= 2)
    chosen = top_ranked(counts, [F.col("n_obs").desc(), F.col("class_id").asc()], max_classes)
    return _of_classes(F.broadcast(chosen), obs, max_points, kept)


def _dimension_value(dimension: str, start: Column, instructor: Column) -> Column:
    if dimension == "instructor":
        return instructor
    if dimension == "hour":
        return F.hour(start).cast("string")
    if dimension == "date":
        return F.date_format(start, "yyyy-MM-dd")
    raise ValueError(f"unknown dimension {dimension!r}: use instructor, hour or date")


def trajectories_by_dimension(
    obs: DataFrame,
    dimension: str = "instructor",
    values: list[str] | None = None,
    top: int = 6,
    max_points: int = 10,
    kept: DataFrame | None = None,
) -> DataFrame:
    """Trajectories of classes whose instructor, start hour or class date is
    in ``values`` (default: the ``top`` values with the most observations)."""
    if values is None:
        per_obs = obs.dropDuplicates(["id"]).select(
            _dimension_value(dimension, F.col("start_ts"), F.col("instructor")).alias("value")
        )
        counts = per_obs.where(F.col("value").isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        chosen = top_ranked(counts, [F.col("n").desc(), F.col("value").asc()], top).select("value")
    else:
        chosen = obs.sparkSession.createDataFrame([(str(v),) for v in values], "value string")
    facts = _class_facts(obs, kept).select(
        "class_id", _dimension_value(dimension, F.col("newest_start"), F.col("newest_instructor")).alias("value")
    )
    classes = facts.join(F.broadcast(chosen), "value", "left_semi")
    return _of_classes(classes, obs, max_points, kept).join(classes, "class_id").select("value", *TRAJECTORY_COLUMNS)


def trajectory_bands(
    obs: DataFrame | None, max_points: int = 10, approximate: bool = False, accuracy: int = 10_000, kept: DataFrame | None = None
) -> DataFrame:
    """Mean and quartiles of free spots as % of capacity per offset.

    Series keep observations with capacity > 0 and a count, need at least two
    values, and are left-padded with their oldest value to the longest series
    length.  Exact quartiles interpolate linearly; ``approximate`` uses
    ``percentile_approx`` instead.  Both aggregate partially per map task, and
    the exact one holds only distinct percentages per offset.
    """
    traj = trajectories(obs, max_points, kept).where((F.col("capacity") > 0) & F.col("spots_available").isNotNull())
    traj = traj.withColumn("value", F.col("spots_available").cast("double") / F.col("capacity") * 100)
    w = Window.partitionBy("class_id").orderBy(F.col("offset").desc())
    whole = Window.partitionBy("class_id")
    traj = traj.withColumn("_pos", F.row_number().over(w)).withColumn("_n", F.max("_pos").over(whole))
    traj = traj.where(F.col("_n") >= 2)
    present = traj.select("class_id", (F.lit(1) - F.col("_pos")).cast("int").alias("offset"), "value", F.lit(True).alias("real"))
    # Pad every series with its oldest value out to max_points; offsets that
    # no real observation reaches lie beyond the longest series and are
    # dropped after aggregation, which equals padding to the longest length.
    oldest = traj.where(F.col("_pos") == F.col("_n")).select("class_id", "value", "_n")
    padding = oldest.where(F.col("_n") < max_points).select(
        "class_id",
        F.explode(F.sequence(F.lit(1 - max_points), -F.col("_n"))).alias("offset"),
        "value",
        F.lit(False).alias("real"),
    )
    points = present.unionByName(padding)
    if approximate:
        q = F.percentile_approx("value", [0.25, 0.75], accuracy)
        p25, p75 = q[0], q[1]
    else:
        p25, p75 = F.percentile("value", 0.25), F.percentile("value", 0.75)
    bands = points.groupBy("offset").agg(
        F.count(F.lit(1)).alias("series"), F.avg("value").alias("mean_pct"), p25.alias("p25_pct"), p75.alias("p75_pct"),
        F.count_if("real").alias("_real"),
    )
    return bands.where(F.col("_real") > 0).drop("_real")


def recent_trajectories(obs: DataFrame, days: int = 3, limit: int = 15, max_points: int = 10, kept: DataFrame | None = None) -> DataFrame:
    """Trajectories of the first ``limit`` classes (by id) dated within
    ``days`` of the latest class date."""
    latest = obs.agg(F.max(F.to_date("start_ts"))).first()[0]
    facts = _class_facts(obs, kept).where("again")
    if latest is None:
        return trajectories(obs.limit(0), max_points)
    eligible = facts.where(F.to_date("newest_start") >= F.date_sub(F.lit(latest), days))
    chosen = top_ranked(eligible, [F.col("class_id").asc()], limit)
    return _of_classes(F.broadcast(chosen), obs, max_points, kept)


def popular_slot_trajectories(obs: DataFrame, slots: int = 4, limit: int = 15, max_points: int = 10, kept: DataFrame | None = None) -> DataFrame:
    """Trajectories of the first ``limit`` classes whose newest observation
    falls in one of the ``slots`` most observed start times."""
    per_obs = obs.dropDuplicates(["id"]).select(_slot(F.col("start_ts")).alias("slot"))
    counts = per_obs.where(F.col("slot").isNotNull()).groupBy("slot").agg(F.count(F.lit(1)).alias("n"))
    top_slots = top_ranked(counts, [F.col("n").desc(), F.col("slot").asc()], slots).select("slot")
    facts = _class_facts(obs, kept).where("again").select("class_id", _slot(F.col("newest_start")).alias("slot"))
    eligible = facts.join(F.broadcast(top_slots), "slot", "left_semi")
    chosen = top_ranked(eligible, [F.col("class_id").asc()], limit).select("class_id", "slot")
    return _of_classes(F.broadcast(chosen), obs, max_points, kept).join(F.broadcast(chosen), "class_id").select("slot", *TRAJECTORY_COLUMNS)


def _slot(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm")


LEAD_COLUMNS = ["class_id", "class_date", "time_slot", "instructor", "total_capacity", "earliest_full_scrape", "days_in_advance", "studio"]


def sellout_lead_time(obs: DataFrame, count_means: str = "free", max_days: int = 30) -> DataFrame:
    """Per sold-out class, whole days between its first full observation and the class.

    ``count_means='free'`` treats a count of 0 as full; ``'booked'`` treats a
    count equal to capacity as full.
    """
    if count_means == "free":
        full = F.col("spots_available") == 0
    elif count_means == "booked":
        full = F.col("spots_available") == F.col("capacity")
    else:
        raise ValueError("count_means must be 'free' or 'booked'")
    first = Window.partitionBy("class_id").orderBy(F.col("scraped_at").asc(), F.col("id").asc())
    df = obs.where(F.coalesce(full, F.lit(False)) & F.col("start_ts").isNotNull())
    df = df.withColumn("_rn", F.row_number().over(first)).where("_rn = 1")
    out = df.select(
        "class_id",
        F.to_date("start_ts").alias("class_date"),
        F.date_format("start_ts", "HH:mm").alias("time_slot"),
        F.coalesce(F.col("instructor"), F.lit("Unknown")).alias("instructor"),
        F.col("capacity").alias("total_capacity"),
        F.col("scraped_at").alias("earliest_full_scrape"),
        F.datediff(F.to_date("start_ts"), F.to_date("scraped_at")).alias("days_in_advance"),
        F.col("source").alias("studio"),
    )
    return out.where(F.col("days_in_advance").between(0, max_days))


def lead_time_histogram(leads: DataFrame, max_days: int = 30) -> DataFrame:
    """Classes per studio and whole day ahead, 0..max_days, zeros included."""
    counts = leads.groupBy("studio", F.col("days_in_advance").alias("days")).agg(F.count(F.lit(1)).alias("classes"))
    grid = leads.select("studio").distinct().select("studio", F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("days"))
    return grid.join(counts, ["studio", "days"], "left").select(
        "studio", "days", F.coalesce("classes", F.lit(0)).cast("long").alias("classes")
    )


def lead_time_summary(leads: DataFrame, sources: DataFrame) -> DataFrame:
    """Per listed source: count, mean and sample deviation (1 decimal), min,
    max and the most common start hour ('N/A' without classes)."""
    hour = F.regexp_extract("time_slot", r"^(\d+)", 1).cast("int")
    per = leads.groupBy(F.col("studio").alias("source")).agg(
        F.count(F.lit(1)).alias("classes"),
        F.bround(F.avg("days_in_advance"), 1).alias("mean_days"),
        F.bround(F.stddev_samp("days_in_advance"), 1).alias("std_days"),
        F.min("days_in_advance").alias("min_days"),
        F.max("days_in_advance").alias("max_days"),
        F.mode(hour, deterministic=True).alias("_peak"),
    )
    out = sources.select("source").distinct().join(per, "source", "left")
    return out.select(
        "source",
        F.coalesce("classes", F.lit(0)).cast("long").alias("classes"),
        "mean_days", "std_days", "min_days", "max_days",
        F.coalesce(F.col("_peak").cast("string"), F.lit("N/A")).alias("peak_hour"),
    )


def full_observations(snapshots: DataFrame, class_date=None) -> DataFrame:
    """Observations whose count equals capacity (every spot taken)."""
    df = snapshots.where(F.col("capacity").isNotNull() & (F.col("spots_available") == F.col("capacity")))
    if class_date is not None:
        df = df.where(F.to_date("start_ts") == F.to_date(F.lit(str(class_date))))
    return df.select("id", "source", "class_name", "instructor", "start_ts", "capacity", "spots_available", "scraped_at")
