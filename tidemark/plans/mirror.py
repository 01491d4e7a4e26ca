"""Mirror-sync jobs: make ``image_catalog`` follow each mirror root's listing.

Two source rules exist:

* **first usable listing, pure** (``first_mirror_source``): each mirror root's
  smallest marked, non-failed listing.  Every such root is reconciled, and an
  empty listing empties it.  These jobs expose the reconcile steps one by one
  (changed rows, new rows, upsert, delete, the full sync).
* **latest listing, guarded** (``latest_mirror_source``): each mirror root's
  greatest marked listing, skipped when it is failed or holds no accepted file
  — the rule of the deployed job, which never lets an unmounted or junk-only
  share wipe the catalog.

Joins are key-wise on (root, product_id); the snapshot is built with a
map-side-limited window on (snapshot_id, product_id), so no step collects a
root's rows into one task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import localtime
from tidemark.operators import listing, mirror
from tidemark.operators import markers as mk
from tidemark.plans import common
from tidemark.session import report_dir, work_dir
from tidemark.sinks import jdbc, staging
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.tables import Tables

log = logging.getLogger("tidemark.mirror")

CATALOG_COLUMNS = ["root", "product_id", "ext", "updated_at"]


def truncate_to_seconds(ts: str | Column) -> Column:
    """Whole-second floor of a TIMESTAMP_NTZ, staying TIMESTAMP_NTZ."""
    c = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    frac = F.pmod(localtime.micros_between(epoch, c), F.lit(1_000_000))
    return F.timestamp_add("MICROSECOND", -frac, c)


def _snap(src: common.Source) -> DataFrame:
    return src.snapshot.select(*CATALOG_COLUMNS)


# --- first usable listing, pure reconcile steps --------------------------------------------


def changed_rows(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows whose product is in the source with a different extension or time."""
    t = Tables(spark, base)
    return mirror.changed_rows(t.image_catalog, _snap(common.first_mirror_source(t)))


def new_rows(spark: SparkSession, base: str) -> DataFrame:
    """Source products the catalog of their root does not hold."""
    t = Tables(spark, base)
    return mirror.new_rows(t.image_catalog, _snap(common.first_mirror_source(t)))


def merge_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Changed rows updated and new products inserted; every other row kept."""
    t = Tables(spark, base)
    return mirror.merge_upsert(t.image_catalog, _snap(common.first_mirror_source(t)))


def delete_missing(spark: SparkSession, base: str, report_path: str | None = None) -> DataFrame:
    """Catalog rows that survive the delete; the removed rows are written as a report."""
    t = Tables(spark, base)
    src = common.first_mirror_source(t)
    removed = mirror.delete_missing(t.image_catalog, _snap(src), src.scope, removed=True)
    path = report_dir(spark, "delete_missing", report_path)
    removed.write.parquet(path)
    log.info("delete_missing: removed rows reported at %s", path)
    return mirror.delete_missing(t.image_catalog, _snap(src), src.scope)


def mirror_sync(spark: SparkSession, base: str) -> DataFrame:
    """Update, insert and delete as one unit: each root follows its first usable listing."""
    t = Tables(spark, base)
    src = common.first_mirror_source(t)
    return mirror.mirror_sync(t.image_catalog, _snap(src), scope=src.scope)


def mirror_sync_null_safe(spark: SparkSession, base: str) -> DataFrame:
    """Mirror sync of the first usable listing where NULL against a value is a difference."""
    t = Tables(spark, base)
    src = common.first_mirror_source(t)
    return mirror.mirror_sync(t.image_catalog, _snap(src), scope=src.scope, null_safe=True)


# --- latest listing, guarded ---------------------------------------------------------------


def latest_catalog(t: Tables, whole_seconds: bool = False) -> tuple[common.Source, DataFrame]:
    """(source, new catalog) of the guarded latest-listing sync, without writing anything."""
    src = common.latest_mirror_source(t)
    snap = _snap(src)
    if whole_seconds:
        snap = snap.withColumn("updated_at", truncate_to_seconds("updated_at"))
    return src, mirror.mirror_sync(t.image_catalog, snap, scope=src.scope)


def mirror_change_plan(spark: SparkSession, base: str) -> DataFrame:
    """What applying each root's latest listing does to every row: insert/update/delete/unchanged."""
    t = Tables(spark, base)
    src = common.latest_mirror_source(t)
    return mirror.change_plan(t.image_catalog, _snap(src), scope=src.scope).select(
        *CATALOG_COLUMNS, "action")


def write_staging(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Write each mirror root's latest snapshot to staging, replacing what was there."""
    t = Tables(spark, base)
    loc = location or work_dir(spark, "staging")
    return staging.write_staging(_snap(common.latest_mirror_source(t)), loc)


def mirror_sync_latest(spark: SparkSession, base: str, store: str | None = None,
                       reports: str | None = None) -> DataFrame:
    """The deployed job on every mirror root's latest listing, published all-or-nothing.

    Steps: stage each usable root's snapshot (replacing earlier staging),
    reconcile the current catalog with the staged rows, publish the new catalog
    as a new version, report rejected files with their reason and accepted-file
    and staged-product counts per root.  Their totals are taken while the report
    is written, logged and kept in the version's commit record.  Returns the
    published catalog read back.
    """
    t = Tables(spark, base)
    store_path = store or work_dir(spark, "image_catalog")
    report_path = report_dir(spark, "mirror_sync_latest", reports)
    vt = VersionedTable(spark, store_path)
    if vt.latest_version() is None:
        vt.publish({"catalog": t.image_catalog}, {"source": "image_catalog"})
    current = vt.read("catalog")

    src = common.latest_mirror_source(t)
    staged = staging.write_staging(_snap(src), f"{store_path.rstrip('/')}-staging")
    new = mirror.mirror_sync(current, staged, scope=staged.select("root").distinct())
    files = listing.split_names(listing.distinct_entries(src.files))
    rejects = listing.rejected_files(files).select("snapshot_id", "root", "name", "reason")
    rejects.write.parquet(f"{report_path}/rejected_files")
    counts = (listing.accepted_counts(files, ["root"]).select("root", "accepted_files")
              .join(staged.groupBy("root").agg(F.count(F.lit(1)).alias("staged_products")),
                    "root", "left"))
    totals = Observation()
    counts.observe(totals, *(F.coalesce(F.sum(c), F.lit(0)).alias(c)
                             for c in ("accepted_files", "staged_products"))
                   ).write.parquet(f"{report_path}/run_counts")
    log.info("mirror sync: %d accepted files, %d staged products (per root at %s/run_counts)",
             totals.get["accepted_files"], totals.get["staged_products"], report_path)
    vt.publish({"catalog": new},
               {"source": "latest listings", "reports": report_path, **totals.get})
    return vt.read("catalog")


def mirror_sync_whole_seconds(spark: SparkSession, base: str) -> DataFrame:
    """Latest mirror sync for a catalog storing whole seconds: file times truncated first."""
    return latest_catalog(Tables(spark, base), whole_seconds=True)[1]


def _matched_latest(t: Tables) -> DataFrame:
    src = common.latest_mirror_source(t)
    cat = t.image_catalog.where(F.col("product_id").isNotNull()).select(
        "root", "product_id", F.col("ext").alias("catalog_ext"),
        F.col("updated_at").alias("catalog_updated_at"))
    snap = src.snapshot.select("root", "product_id", F.col("ext").alias("snapshot_ext"),
                               F.col("updated_at").alias("snapshot_updated_at"))
    return cat.join(snap, ["root", "product_id"])


def null_hidden_changes(spark: SparkSession, base: str) -> DataFrame:
    """Rows the latest sync keeps only because a NULL hides a difference."""
    m = _matched_latest(Tables(spark, base))
    pairs = ([F.col("catalog_ext"), F.col("catalog_updated_at")],
             [F.col("snapshot_ext"), F.col("snapshot_updated_at")])
    hidden = ~mirror.any_differs(*pairs) & mirror.any_differs(*pairs, null_safe=True)
    return m.where(hidden).select("root", "product_id", "catalog_ext", "catalog_updated_at",
                                  "snapshot_ext", "snapshot_updated_at")


def second_precision_drift(spark: SparkSession, base: str) -> DataFrame:
    """Rows the latest sync would update only because the catalog stored whole seconds."""
    m = _matched_latest(Tables(spark, base))
    ext_same = ~mirror.differs(F.col("catalog_ext"), F.col("snapshot_ext"))
    c, s = F.col("catalog_updated_at"), F.col("snapshot_updated_at")
    drift = (ext_same & c.isNotNull() & s.isNotNull() & (c != s)
             & (truncate_to_seconds(c) == truncate_to_seconds(s)))
    return m.where(drift).select("root", "product_id", "catalog_updated_at", "snapshot_updated_at")


def product_coverage_across_roots(spark: SparkSession, base: str) -> DataFrame:
    """Per product code, how many mirror roots hold it after the latest mirror sync."""
    new = latest_catalog(Tables(spark, base))[1]
    return (new.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.count_distinct("root").alias("roots")))


def unresolved_image_links(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows after the latest sync whose link ``<product code>.<extension>`` is no file.

    ``file_name`` is the product's current picture, such as ``007.jpg`` or ``7.JPG``.
    """
    src, new = latest_catalog(Tables(spark, base))
    link = F.concat_ws(".", F.col("product_id").cast("string"), "ext")
    rows = new.select("root", "product_id", "ext", link.alias("link")).distinct()
    chosen = src.snapshot.select("root", "product_id", F.col("name").alias("file_name"))
    files = src.files.select("root", F.col("name").alias("link"))
    return (rows.join(chosen, ["root", "product_id"]).join(files, ["root", "link"], "left_anti")
            .select("root", "product_id", "ext", "link", "file_name"))


def extension_mix(spark: SparkSession, base: str) -> DataFrame:
    """Products per lower-case extension in each mirror root's latest snapshot."""
    snap = common.latest_mirror_source(Tables(spark, base)).snapshot
    return snap.groupBy("root", "ext").agg(F.count(F.lit(1)).alias("products"))


def stale_images(spark: SparkSession, base: str, days: int = 365) -> DataFrame:
    """Snapshot products whose image is more than ``days`` days older than the listing run."""
    t = Tables(spark, base)
    src = common.latest_mirror_source(t)
    s = src.snapshot.join(src.chosen.select("snapshot_id", "run_ts"), "snapshot_id")
    old = s.where(F.col("updated_at") < F.col("run_ts") - F.expr(f"INTERVAL {int(days)} DAYS"))
    age = F.floor(localtime.micros_between("updated_at", "run_ts")
                  / F.lit(86_400_000_000)).cast("bigint")
    return old.select("root", "product_id", "updated_at", age.alias("age_days"))


def guard_non_empty(spark: SparkSession, base: str) -> DataFrame:
    """Mirror listings that must leave the catalog unchanged: no entries or no accepted file."""
    t = Tables(spark, base)
    ids = mk.of_mode(mk.distinct_markers(t.markers), t.roots, common.MIRROR).select(
        "snapshot_id", "root").distinct()
    ents = common.entries_of(t, ids)
    per = listing.with_acceptance(listing.split_names(ents)).groupBy("snapshot_id").agg(
        F.count_if(F.col("is_file") & F.col("reason").isNull()).alias("_accepted"))
    out = ids.join(per, "snapshot_id", "left").where(
        F.coalesce(F.col("_accepted"), F.lit(0)) == 0)
    return out.select("snapshot_id", "root",
                      F.when(F.col("_accepted").isNull(), F.lit("no_entries"))
                      .otherwise(F.lit("no_accepted")).alias("reason"))


# --- relational catalog ------------------------------------------------------------------


def sync_database_catalog(spark: SparkSession, snapshot: DataFrame, url: str,
                          catalog_table: str, staging_table: str,
                          properties: dict[str, str] | None = None) -> list[int]:
    """Refill the staging table (own commit), then update/insert/delete in one transaction.

    Returns the statement row counts (updated, inserted, deleted).  On failure
    the transaction is rolled back and readers keep the previous catalog.
    """
    jdbc.load(spark, snapshot.select(*CATALOG_COLUMNS), url, staging_table, ["root", "ext"],
              properties)
    return jdbc.run_transaction(spark, url, jdbc.mirror_statements(catalog_table, staging_table),
                                properties)


def mirror_sync_to_database(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    """The latest mirror sync against a relational catalog; returns the table after commit.

    Without ``url`` an in-memory embedded Derby database private to this JVM is
    used, loaded from ``image_catalog``.
    """
    t = Tables(spark, base)
    import uuid
    db_url = url or f"jdbc:derby:memory:tidemark_{uuid.uuid4().hex};create=true"
    key = ("root", "product_id")
    jdbc.create_table(spark, db_url, "image_catalog", jdbc.CATALOG_DDL, index=key)
    jdbc.create_table(spark, db_url, "staging", jdbc.CATALOG_DDL, index=key)
    jdbc.load(spark, t.image_catalog.select(*CATALOG_COLUMNS), db_url, "image_catalog",
              ["root", "ext"])
    src = common.latest_mirror_source(t)
    counts = sync_database_catalog(spark, _snap(src), db_url, "image_catalog", "staging")
    log.info("database mirror sync: %d updated, %d inserted, %d deleted", *counts)
    return jdbc.read(spark, db_url, "image_catalog").select(
        F.col("root"), F.col("product_id").cast("bigint"), F.col("ext"),
        F.col("updated_at").cast("timestamp_ntz"))
