"""All observations of classes, parsed once and kept for the reports.

A load parses only snapshots whose id no earlier load held and adds them to the
observation table.  Recording the load's ids is the last step and makes its
observations visible; a load that dies before is repeated without leaving
anything twice.

Trajectory reports read a small table with the newest points of each class.  The
first report after a load works the new observations into it and rewrites just
the parts they touch, so loads that no such report follows don't pay for it.
However the snapshots are split into loads, both tables end up the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import history as H
from slotwise.operators import trajectories as T
from slotwise.sources.known_ids import KnownIds
from slotwise.sources.parts import PartedTable, month_part, source_parts
from slotwise.sources.tables import append_table, read_appendable

OBSERVATION_SCHEMA = (
    "id bigint, class_id string, source string, run_id string, scraped_at timestamp, start_ts timestamp, "
    "end_ts timestamp, instructor string, capacity int, spots_available int"
)
POINTS = 10


class ObservationStore:
    """Observations and the newest ``points`` of each class below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, points: int = POINTS):
        self.spark, self.path, self.points = spark, f"{folder.rstrip('/')}/observations", points
        self.known = KnownIds(spark, f"{folder.rstrip('/')}/observed_ids")
        schema = spark.createDataFrame([], T.SERIES_SCHEMA).schema
        newest = F.get("points", F.lit(0))["scraped_at"]
        self.series = PartedTable(spark, f"{folder.rstrip('/')}/series", schema, month_part(F.col("source"), newest), ["class_id"])
        self.in_series = f"{folder.rstrip('/')}/series_loads"

    def load(self, snapshots: DataFrame, profiles: DataFrame) -> None:
        """Add the snapshots that are not in the table yet."""
        load = uuid.uuid4().hex[:12]
        new = H.class_observations(self.known.missing_from(snapshots), profiles, F.col("start_ts").alias("stored_start_ts"))
        append_table(new.withColumn("load", F.lit(load)), self.path, ["load"])
        self.known.add(self._loads([load]), load)

    def _grow_series(self, new: DataFrame) -> None:
        new = new.persist()
        try:
            held = self.series.read(source_parts(self.series, new)).join(new.select("class_id"), "class_id", "left_semi")
            touched = {r[0] for r in held.unionByName(new).select(self.series.part).distinct().collect()}
            if touched:
                self.series.replace(T.combined_points(self.series.read(touched), new, self.points), touched)
        finally:
            new.unpersist()

    def _loads(self, loads: list[str]) -> DataFrame:
        rows = read_appendable(self.spark, self.path, f"{OBSERVATION_SCHEMA}, stored_start_ts timestamp, load string")
        return rows.where(F.col("load").isin(loads)).drop("load")

    def observations(self) -> DataFrame:
        """One row per snapshot id, with times and counts filled in from the
        items; ``stored_start_ts`` is the start time without that."""
        return self._loads(self.known.loads())

    def newest_points(self, points: int) -> DataFrame | None:
        """The newest points of each class, if enough are kept for ``points``."""
        if points > self.points:
            return None
        done = {r[0] for r in read_appendable(self.spark, self.in_series, "load string").collect()}
        new = [load for load in self.known.loads() if load not in done]
        if new:
            # A load worked in twice, after a stop before the last step, changes nothing.
            self._grow_series(T.newest_points(as_stored(self._loads(new)), self.points))
            append_table(self.spark.createDataFrame([(load,) for load in new], "load string").coalesce(1), self.in_series)
        return self.series.read()


def as_stored(observations: DataFrame) -> DataFrame:
    """Observations whose start is the stored one, as trajectories take it."""
    return observations.withColumn("start_ts", F.col("stored_start_ts"))
