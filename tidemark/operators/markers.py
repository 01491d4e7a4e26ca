"""Snapshot markers: which listing applies, and in what order.

Markers arrive in ``arrived_at`` order (ties broken by ``snapshot_id``).  A
marker *qualifies* when its ``snapshot_id`` exceeds every ``snapshot_id`` of
the same root that arrived before it; late, re-sent and exactly repeated
markers do nothing.  Listing ids grow with run time within a root, so the
qualifying markers of a root are in both arrival and run order.

Markers are one row per listing, far fewer than entries; the per-root window
here sorts only markers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPEAT, STALE = "repeat", "stale"


def distinct_markers(markers: DataFrame) -> DataFrame:
    return markers.select("snapshot_id", "root", "run_ts", "arrived_at").distinct()


def qualify(markers: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Distinct markers with ``qualifies`` and, for the others, ``reason``.

    ``prior`` optionally holds ``(root, last_seen_snapshot_id)`` from markers
    already processed (a stream's earlier micro-batches); they count as having
    arrived before every marker here.
    """
    m = distinct_markers(markers)
    order = Window.partitionBy("root").orderBy("arrived_at", "snapshot_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("_prev_max", F.max("snapshot_id").over(before))
    copies = Window.partitionBy("root", "snapshot_id").orderBy("arrived_at")
    m = m.withColumn("_copy_no", F.row_number().over(copies))
    if prior is not None:
        p = prior.select("root", F.col("last_seen_snapshot_id").alias("_prior_max"))
        m = m.join(p, "root", "left")
    else:
        m = m.withColumn("_prior_max", F.lit(None).cast("bigint"))
    prev = F.greatest(F.col("_prev_max"), F.col("_prior_max"))
    qualifies = prev.isNull() | (F.col("snapshot_id") > prev)
    repeat = (F.col("_copy_no") > 1) | (F.col("snapshot_id") == F.col("_prior_max"))
    return (m.withColumn("qualifies", qualifies)
            .withColumn("reason", F.when(~qualifies, F.when(repeat, F.lit(REPEAT))
                                         .otherwise(F.lit(STALE))))
            .drop("_prev_max", "_copy_no", "_prior_max"))


def latest_marker(markers: DataFrame) -> DataFrame:
    """Per root, the marker with the greatest snapshot_id: (root, snapshot_id, run_ts)."""
    m = distinct_markers(markers)
    return (m.groupBy("root")
            .agg(F.max_by(F.struct("snapshot_id", "run_ts"), "snapshot_id").alias("m"))
            .select("root", "m.snapshot_id", "m.run_ts"))


def first_marker(markers: DataFrame) -> DataFrame:
    """Per root, the marker with the smallest snapshot_id: (root, snapshot_id, run_ts)."""
    m = distinct_markers(markers)
    return (m.groupBy("root")
            .agg(F.min_by(F.struct("snapshot_id", "run_ts"), "snapshot_id").alias("m"))
            .select("root", "m.snapshot_id", "m.run_ts"))


def of_mode(df: DataFrame, roots: DataFrame, mode: str) -> DataFrame:
    """Rows of roots whose ``sync_mode`` is ``mode`` (roots is one row per root)."""
    return df.join(roots.where(F.col("sync_mode") == mode).select("root"), "root", "left_semi")
