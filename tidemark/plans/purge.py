"""Clean-up jobs: find files whose trimmed stem is not numeric, report or delete them."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import listing
from tidemark.plans import common
from tidemark.session import report_dir, work_dir
from tidemark.sinks import purge
from tidemark.sources.tables import Tables

log = logging.getLogger("tidemark.purge")

DRY_RUN = "dry_run"


def latest_candidates(t: Tables) -> DataFrame:
    """Clean-up candidates of each root's latest complete listing: root, snapshot_id, name."""
    latest = common.latest_markers(t)
    files = listing.distinct_entries(common.chosen_files(t, latest))
    return listing.purge_candidates(files).select("root", "snapshot_id", "name")


def purge_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per root with a marker: candidates in its latest listing (0 allowed) and the run mode."""
    t = Tables(spark, base)
    latest = common.latest_markers(t).select("root", "snapshot_id")
    c = latest_candidates(t).groupBy("root").agg(F.count(F.lit(1)).alias("_n"))
    return latest.join(c, "root", "left").select(
        "root", "snapshot_id", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("candidates"),
        F.lit(DRY_RUN).alias("mode"))


def purge_report(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """Dry-run clean-up of each root's latest listing; per-root totals written as a report."""
    t = Tables(spark, base)
    rows = latest_candidates(t).withColumn("status", F.lit(purge.WOULD_DELETE))
    path = report_dir(spark, "purge_report", report_path)
    purge_summary(spark, base).write.parquet(path)
    total = spark.read.parquet(path).agg(F.sum("candidates").alias("n")).first()["n"]
    log.info("dry run: %s clean-up candidates, nothing deleted (per root at %s)", total, path)
    return rows.select("root", "snapshot_id", "name", "status")


def manifest_all_listings(t: Tables) -> DataFrame:
    """Distinct (root, name) of clean-up candidates in any complete listing of the root."""
    files = listing.regular_files(common.complete(t, distinct=False))
    return listing.purge_candidates(files).select("root", "name").distinct()


def purge_folders(spark: SparkSession, folders: DataFrame, manifest: DataFrame,
                  remove: Callable[[str], None] | None = None,
                  work: str | None = None) -> DataFrame:
    """Remove the manifest's files from each root's folder; one outcome row per entry.

    ``folders`` maps ``root`` to the ``path`` of its folder; ``remove`` removes
    one file (``None``: dry run).  A root without a folder has no files left, so its
    entries count as deleted.  Logs the total of candidates, deleted or not.
    """
    w = work or work_dir(spark, "purge")
    m = manifest.select("root", "name").join(folders.select("root", "path"), "root", "left")
    out = purge.purge_files(spark, m, w, remove=remove)
    total = out.count()
    log.info("purge (%s): %d candidates", "dry run" if remove is None else "delete", total)
    return out
