"""Streaming jobs: apply or report listings as their markers arrive.

Each job is a :func:`tidemark.streaming.runner.run` with a handler that turns
one micro-batch of markers into the next published version.  Within a batch,
markers are qualified against everything seen before (progress) and applied
per root in snapshot order with the batch replay operators, so the result
does not depend on how markers are split into micro-batches.

Every job takes ``markers`` (a folder or glob of marker files; by default the
``snapshot_markers`` table under ``base``), ``store`` (where versions are
published) and ``checkpoint`` (Spark's stream checkpoint).  The store defaults to a fresh
folder under the cluster's checkpoint folder, the checkpoint to a folder beside the store.
With ``every``, such as ``"1 hour"``, a job keeps looking for new markers until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import localtime
from tidemark.operators import listing
from tidemark.operators import markers as mk
from tidemark.operators.replay import mirror_replay
from tidemark.operators.touch import touch_replay
from tidemark.plans import common, history
from tidemark.plans.listings import counts_for
from tidemark.session import work_dir
from tidemark.sinks.purge import WOULD_DELETE
from tidemark.sinks.versioned import BucketedTable, VersionedTable
from tidemark.sources.tables import Tables
from tidemark.streaming import runner

MARKER_COLUMNS = ["snapshot_id", "root", "run_ts", "arrived_at"]


def default_markers(base: str) -> str:
    """Glob naming the markers table file, usable as a stream source path."""
    return f"{base.rstrip('/')}/snapshot_marker[s].parquet"


def _setup(spark: SparkSession, name: str, base: str, markers: str | None, store: str | None,
           checkpoint: str | None) -> tuple[Tables, str, str, str]:
    t = Tables(spark, base)
    path = store or work_dir(spark, "streams", name)
    ck = checkpoint or f"{path.rstrip('/')}-checkpoint"
    return t, markers or default_markers(base), path, ck


def _qualified(batch: DataFrame, prior: DataFrame) -> tuple[DataFrame, DataFrame]:
    q = mk.qualify(batch, prior)
    return q, q.where(F.col("qualifies")).select(*MARKER_COLUMNS)


def _catalog_stream(spark: SparkSession, name: str, base: str, markers, store, checkpoint,
                    files_per_trigger, every, initial: DataFrame, schema, mode: str, step) -> DataFrame:
    """Shared driver of the mirror and touch streams over a bucketed catalog.

    ``step(t, qualifying markers, current rows of the touched buckets)`` returns
    (new rows of those buckets, applied (root, snapshot_id) rows).
    """
    t, src, path, ck = _setup(spark, name, base, markers, store, checkpoint)
    bt = BucketedTable(spark, path)
    if bt.store.latest_version() is None:
        bt.publish("catalog", initial, None, {"progress": runner.empty_progress(spark)},
                   {"epoch": -1})

    def apply(batch: DataFrame, epoch_id: int) -> None:
        prior = bt.store.read("progress", runner.PROGRESS_SCHEMA)
        q, qual = _qualified(mode_filter(t, batch, mode), prior)
        touched = bt.buckets_holding(qual)
        current = bt.read("catalog", schema, touched)
        rows, applied = step(t, qual, current)
        bt.publish("catalog", rows, touched,
                   {"progress": runner.advance_progress(prior, q, applied)}, {"epoch": epoch_id})

    runner.run(spark, src, ck, apply, files_per_trigger, every)
    return bt.read("catalog", schema)


def mode_filter(t: Tables, batch: DataFrame, mode: str) -> DataFrame:
    m = mk.of_mode(batch, t.roots, common.MIRROR if mode.startswith("mirror") else common.TOUCH)
    if mode == "mirror_in_window":
        m = m.where(localtime.in_window(localtime.to_local("run_ts")))
    return m


def _mirror_step(t: Tables, qual: DataFrame, current: DataFrame):
    applied = history.applied_listings(t, qual)
    r = mirror_replay(current, applied.steps, applied.snaps)
    return r.final, applied.steps


def _touch_step(t: Tables, qual: DataFrame, current: DataFrame):
    batches = common.touch_batch(t, qual).withColumn("seq", F.col("snapshot_id"))
    return touch_replay(current, batches), batches.select("root", "snapshot_id").distinct()


def mirror_sync_stream(spark: SparkSession, base: str, markers: str | None = None,
                       store: str | None = None, checkpoint: str | None = None,
                       files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Apply mirror listings to image_catalog as markers arrive; return the final catalog."""
    t = Tables(spark, base)
    return _catalog_stream(spark, "mirror_sync", base, markers, store, checkpoint,
                           files_per_trigger, every, t.image_catalog, schemas.IMAGE_CATALOG, "mirror",
                           _mirror_step)


def mirror_sync_in_window_stream(spark: SparkSession, base: str, markers: str | None = None,
                                 store: str | None = None, checkpoint: str | None = None,
                                 files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Mirror stream that only applies listings run inside the São Paulo operating window."""
    t = Tables(spark, base)
    return _catalog_stream(spark, "mirror_sync_in_window", base, markers, store, checkpoint,
                           files_per_trigger, every, t.image_catalog, schemas.IMAGE_CATALOG,
                           "mirror_in_window", _mirror_step)


def touch_sync_stream(spark: SparkSession, base: str, markers: str | None = None,
                      store: str | None = None, checkpoint: str | None = None,
                      files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Apply touch listings to touch_catalog as markers arrive; return the final catalog."""
    t = Tables(spark, base)
    return _catalog_stream(spark, "touch_sync", base, markers, store, checkpoint,
                           files_per_trigger, every, t.touch_catalog, schemas.TOUCH_CATALOG, "touch",
                           _touch_step)


def _append_stream(spark, name, base, markers, store, checkpoint, files_per_trigger, every, rows_of,
                   schema: str) -> DataFrame:
    t, src, path, ck = _setup(spark, name, base, markers, store, checkpoint)
    vt = VersionedTable(spark, path)
    if vt.latest_version() is None:
        vt.publish({"progress": runner.empty_progress(spark)}, {"epoch": -1})

    def apply(batch: DataFrame, epoch_id: int) -> None:
        prior = vt.read("progress", runner.PROGRESS_SCHEMA)
        q, qual = _qualified(batch, prior)
        vt.publish({"rows": rows_of(t, qual),
                    "progress": runner.advance_progress(prior, q, qual)}, {"epoch": epoch_id})

    runner.run(spark, src, ck, apply, files_per_trigger, every)
    return runner.read_appended(vt, "rows", schema)


def _purge_rows(t: Tables, qual: DataFrame) -> DataFrame:
    ents = listing.distinct_entries(common.entries_of(t, qual), listing.FILE_COLUMNS)
    return listing.purge_candidates(listing.regular_files(ents)).select("root", "name",
                                                                        "snapshot_id")


def purge_stream(spark: SparkSession, base: str, markers: str | None = None,
                 store: str | None = None, checkpoint: str | None = None,
                 files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Clean-up candidates of every qualifying listing, appended once per marker.

    Result: one row per (root, name) with the first snapshot that listed it as
    a candidate and status ``would_delete``.
    """
    rows = _append_stream(spark, "purge", base, markers, store, checkpoint, files_per_trigger, every,
                          _purge_rows, "root string, name string, snapshot_id bigint")
    return rows.groupBy("root", "name").agg(
        F.min("snapshot_id").alias("first_snapshot_id")).withColumn("status", F.lit(WOULD_DELETE))


def _reject_rows(t: Tables, qual: DataFrame) -> DataFrame:
    m = mk.of_mode(qual, t.roots, common.MIRROR)
    ents = listing.distinct_entries(common.entries_of(t, m), listing.FILE_COLUMNS)
    return listing.rejected_files(listing.split_names(listing.regular_files(ents))).select(
        "snapshot_id", "root", "name", "reason")


def reject_stream(spark: SparkSession, base: str, markers: str | None = None,
                  store: str | None = None, checkpoint: str | None = None,
                  files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Rejected files of each qualifying mirror listing, with reasons, appended per marker."""
    return _append_stream(spark, "reject", base, markers, store, checkpoint, files_per_trigger, every,
                          _reject_rows,
                          "snapshot_id bigint, root string, name string, reason string")


def run_counts_stream(spark: SparkSession, base: str, markers: str | None = None,
                      store: str | None = None, checkpoint: str | None = None,
                      files_per_trigger: int | None = None, every: str | None = None) -> DataFrame:
    """Per-listing run counts emitted as qualifying markers arrive."""
    return _append_stream(
        spark, "run_counts", base, markers, store, checkpoint, files_per_trigger, every,
        lambda t, qual: counts_for(qual, t.entries),
        "snapshot_id bigint, root string, entries bigint, regular_files bigint, "
        "accepted_files bigint, rejected_files bigint, products bigint")
