"""Spark-native analytics for repeated snapshots of bookable class timetables.

Captured schedule items (JSON files, rendered pages, or rows already stored) are
normalised into an append-only snapshot history, merged incrementally into one
current row per class, and analysed: occupancy, revenue, booking trajectories,
sell-out lead times and data quality.

Every job is a lazy ``DataFrame -> DataFrame`` transformation built from
built-in Spark SQL expressions, so Catalyst can prune columns, push filters to
the Parquet scan and plan shuffles; Python runs inside tasks only where HTML
has to be parsed.
"""

__all__ = ["session", "profiles"]
