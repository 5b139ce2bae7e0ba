"""How full are each source's classes: the flagship end-to-end job.

Raw items are identified (class id), reduced to the newest observation per
class, their counts re-read from the raw ratio where the first pass missed
them, and summarised per source with a Good / Average / Low label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import merge as M
from slotwise.operators import normalize as N
from slotwise.operators.occupancy import fill_pct
from slotwise.plans.tables import Tables
from slotwise.profiles import with_profile


def newest_per_class(snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """The newest observation of every class with counts re-read from raw.

    Raw JSON is parsed once, for the class id and the count re-read together;
    only narrow columns then cross the shuffle that picks the newest row.
    """
    cols = ["id", "source", "raw", "scraped_at", "class_name", "instructor", "location", "start_ts", "capacity", "spots_available"]
    df = N.with_class_id(N.with_raw(with_profile(snapshots.select(*cols), profiles)))
    df = N.with_enrichment(df, times=False)
    narrow = df.select("class_id", "id", "source", "scraped_at", "capacity", "spots_available")
    return M.latest_per_key(narrow, ["class_id"], M.newest_first()).select("class_id", "source", "capacity", "spots_available")


def fill_overview(latest: DataFrame) -> DataFrame:
    """Per source: classes, mean fill %, % of classes full, and a label."""
    f = fill_pct()
    per = latest.groupBy("source").agg(
        F.count(F.lit(1)).alias("classes"),
        F.coalesce(F.avg(f), F.lit(0.0)).alias("avg_fill"),
        F.coalesce(F.try_divide(F.count_if(f >= 100) * 100.0, F.count(f)), F.lit(0.0)).alias("pct_full"),
    )
    label = F.when(F.col("avg_fill") > 75, "Good").when(F.col("avg_fill") > 50, "Average").otherwise("Low")
    return per.withColumn("label", label)


def source_fill_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fill_overview(newest_per_class(t.snapshots, t.profiles))
