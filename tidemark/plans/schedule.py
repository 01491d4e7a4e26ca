"""Jobs over the marker table: replays, run times, operating window, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import localtime
from tidemark.operators import markers as mk
from tidemark.sources.tables import Tables


def _runs(t: Tables) -> DataFrame:
    return mk.distinct_markers(t.markers).select("snapshot_id", "root", "run_ts").distinct()


def marker_replays(spark: SparkSession, base: str) -> DataFrame:
    """Markers a stream ignores: repeats of an applied snapshot or late arrivals."""
    q = mk.qualify(Tables(spark, base).markers)
    return q.where(~F.col("qualifies")).select("snapshot_id", "arrived_at", "root", "reason")


def operating_window(spark: SparkSession, base: str) -> DataFrame:
    """Whether each run falls in the 07:00-19:00 São Paulo window, next opening and wait."""
    runs = _runs(Tables(spark, base)).select("snapshot_id", "run_ts").distinct()
    return localtime.with_operating_window(runs, "run_ts").select(
        "snapshot_id", "run_ts", "local_ts", "in_window", "next_open", "wait_seconds")


def local_time(spark: SparkSession, base: str) -> DataFrame:
    """Each run time as ISO-8601 São Paulo local time with its UTC offset."""
    runs = _runs(Tables(spark, base)).select("snapshot_id", "run_ts").distinct()
    return localtime.with_local_time(runs, "run_ts").select("snapshot_id", "run_ts", "local_text")


def runs_in_window_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Runs per root and São Paulo local day, inside and outside the operating window."""
    runs = _runs(Tables(spark, base)).withColumn("_local", localtime.to_local("run_ts"))
    inside = localtime.in_window("_local")
    return (runs.groupBy("root", F.to_date("_local").alias("local_date"))
            .agg(F.count_if(inside).alias("runs_in_window"),
                 F.count_if(~inside).alias("runs_outside")))


def snapshot_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Time between consecutive listings of each root, to spot missed hourly runs."""
    runs = _runs(Tables(spark, base))
    w = Window.partitionBy("root").orderBy("snapshot_id")
    out = runs.withColumns({
        "previous_snapshot_id": F.lag("snapshot_id").over(w),
        "_prev_ts": F.lag("run_ts").over(w),
    }).where(F.col("previous_snapshot_id").isNotNull())
    return out.select("snapshot_id", "root", "previous_snapshot_id",
                      localtime.seconds_between("_prev_ts", "run_ts").alias("gap_seconds"))
