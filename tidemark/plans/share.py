"""The deployed mirror job end to end: scan share folders, then sync the catalog.

``mirror_sync_from_share`` scans each mirror root's folder, keeps regular
files, accepts numeric names, keeps the newest file per product and mirrors
the result into the catalog.  A root whose scan yields no accepted file (a
missing, empty or junk-only folder) keeps its rows.  Rejected files are
reported with their reason, the snapshot is staged, and the new catalog is
published all-or-nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dedup, listing, mirror
from tidemark.plans import common
from tidemark.session import report_dir, work_dir
from tidemark.sinks import rename, staging
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.scan import scan_files

log = logging.getLogger("tidemark.share")


def mirror_sync_from_listing(spark: SparkSession, scanned: DataFrame, catalog: DataFrame,
                             store: str | None = None, reports: str | None = None) -> DataFrame:
    """Mirror ``catalog`` to a scanned listing (``root, name, is_file, mtime``); return it published.

    With the same ``store`` and ``reports``, a further run goes on from the catalog published
    last and adds a report of its own.
    """
    report_path = report_dir(spark, "mirror_sync_from_share", reports)
    scanned.write.parquet(f"{report_path}/listing")
    fixed = spark.read.schema("root string, name string, is_file boolean, mtime timestamp_ntz"
                              ).parquet(f"{report_path}/listing")
    files = listing.split_names(listing.regular_files(fixed))
    listing.rejected_files(files).select("root", "name", "reason").write \
        .parquet(f"{report_path}/rejected_files")
    recs = listing.typed_records(files).select("root", "product_id", "name", "ext", "updated_at")
    snap = dedup.latest_per_key(recs, ["root", "product_id"])
    staged = staging.write_staging(snap, f"{report_path}/staging")
    vt = VersionedTable(spark, store or work_dir(spark, "image_catalog"))
    if vt.latest_version() is None:
        vt.publish({"catalog": catalog}, {"source": "initial catalog"})
    current = vt.read("catalog")
    new = mirror.mirror_sync(current, staged, scope=staged.select("root").distinct())
    vt.publish({"catalog": new}, {"source": "share scan", "reports": report_path})
    log.info("share sync published; rejected files at %s/rejected_files", report_path)
    return vt.read("catalog")


def mirror_sync_from_share(spark: SparkSession, folders: DataFrame, catalog: DataFrame,
                           store: str | None = None, reports: str | None = None) -> DataFrame:
    """Scan ``folders`` (``root``, ``path``) and mirror the catalog to what they hold.

    A missing folder lists nothing; any other scan error fails the run before
    anything is staged or published.
    """
    scanned = scan_files(spark, folders, on_missing="empty")
    return mirror_sync_from_listing(spark, scanned, catalog, store, reports)


def repair_image_links(spark: SparkSession, folders: DataFrame, dry_run: bool = True,
                       work: str | None = None) -> DataFrame:
    """Rename each product's current picture to ``<product code>.<extension>``, as its link says.

    ``folders`` has ``root`` and ``path``.  A picture that already has its name gives no row.
    Otherwise status is ``renamed``, ``swapped`` if an older picture had the name and took the
    other one, ``taken`` if something else has it and both stay, or ``error``.
    """
    scanned = common.materialize(scan_files(spark, folders))
    recs = listing.typed_records(listing.regular_files(scanned))
    current = dedup.latest_per_key(recs, ["root", "product_id"]).withColumn(
        "new_name", F.concat_ws(".", F.col("product_id").cast("string"), "ext"))
    holders = scanned.select("root", F.col("name").alias("new_name"),
                             F.col("is_file").alias("_file"), F.col("mtime").alias("_held"))
    # Only a picture of the same product can have this name, or something that isn't a file.
    status = (F.when(F.col("_file").isNull(), rename.RENAMED)
              .when(F.col("_file") & (F.col("_held") < F.col("updated_at")), rename.SWAPPED)
              .otherwise(rename.TAKEN))
    plan = (current.where(F.col("name") != F.col("new_name"))
            .join(holders, ["root", "new_name"], "left").join(folders.select("root", "path"), "root")
            .select("root", "path", "product_id", "name", "new_name",
                    F.col("updated_at").alias("mtime"), status.alias("status")))
    return rename.rename_files(plan, work or work_dir(spark, "rename"), dry_run)
