"""Derived inputs shared by the jobs: complete listings, chosen listings, snapshots.

Every job reads the five listing tables through :class:`tidemark.sources.tables.Tables`
and builds on the relations here, so each rule (what a complete listing is,
which listing a sync applies, how a snapshot is made) is written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import dedup, listing, markers as mk
from tidemark.session import work_dir
from tidemark.sources.tables import Tables

MIRROR, TOUCH = "mirror", "touch"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used for relations that several branches of a job read (snapshots, batches,
    step lists): each branch then reads the written rows instead of scanning
    and shuffling the listing table again, and a lost executor recomputes from
    the written table rather than from the raw entries.  Unlike an eager RDD
    checkpoint, the write computes ``df`` only once.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def complete(t: Tables, distinct: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Entries of listings with a marker (one row per snapshot_id and name if ``distinct``)."""
    return listing.complete_entries(t.entries, t.markers, distinct=distinct, columns=columns)


def failed_ids(t: Tables) -> DataFrame:
    """snapshot_id of listings holding a regular file with a NULL mtime."""
    return listing.failed_snapshots(t.entries)


def entries_of(t: Tables, chosen: DataFrame) -> DataFrame:
    """Entries of the chosen listings (``chosen`` has a snapshot_id column)."""
    return listing.entries_for(t.entries, chosen)


def chosen_files(t: Tables, chosen: DataFrame) -> DataFrame:
    """Regular files of the chosen listings, stored.

    Choosing comes first this way.  In one plan, Spark would move tests of names below the
    join that chooses, and apply them to every entry of the table.
    """
    return materialize(listing.regular_files(entries_of(t, chosen)).select(*listing.FILE_COLUMNS))


def records_of(entries: DataFrame) -> DataFrame:
    """Accepted regular files as typed records (duplicates kept; dedup as needed)."""
    return listing.typed_records(listing.split_names(listing.regular_files(entries)))


def snapshot_of(entries: DataFrame) -> DataFrame:
    """Newest accepted file per (snapshot_id, product_id), ties to the smallest name.

    Exact duplicate entries cannot change an arg-max, so no dedup pass is needed.
    Columns: snapshot_id, root, product_id, name, ext, updated_at.
    """
    recs = records_of(entries).select("snapshot_id", "root", "product_id", "name", "ext",
                                      "updated_at")
    return dedup.latest_per_key(recs, ["snapshot_id", "product_id"])


def latest_markers(t: Tables, mode: str | None = None) -> DataFrame:
    m = t.markers if mode is None else mk.of_mode(t.markers, t.roots, mode)
    return mk.latest_marker(m)


def first_markers(t: Tables, mode: str | None = None) -> DataFrame:
    m = t.markers if mode is None else mk.of_mode(t.markers, t.roots, mode)
    return mk.first_marker(m)


def first_usable_markers(t: Tables, mode: str = MIRROR) -> DataFrame:
    """Per root of ``mode``, the smallest marked snapshot whose listing is not failed."""
    m = mk.of_mode(t.markers, t.roots, mode).join(failed_ids(t), "snapshot_id", "left_anti")
    return mk.first_marker(m)


@dataclass
class Source:
    """A chosen listing per root, turned into a mirror snapshot.

    ``snapshot``: (root, snapshot_id, product_id, name, ext, updated_at), failed
    listings excluded.  ``scope``: roots the sync reconciles.  ``files``: regular
    files of the chosen listings, stored, where the source reads them more than once.
    """

    chosen: DataFrame
    snapshot: DataFrame
    scope: DataFrame
    files: DataFrame | None = None


def guarded_source(t: Tables, chosen: DataFrame) -> Source:
    """Sync source that skips failed and empty listings (the deployed rule).

    A root is reconciled only when its chosen listing is not failed and holds
    at least one accepted file; otherwise its catalog rows stay as they are.
    """
    files = chosen_files(t, chosen)
    snap = materialize(snapshot_of(files).join(listing.failed_snapshots(files), "snapshot_id",
                                               "left_anti"))
    scope = snap.select("root").distinct()
    return Source(chosen=chosen, snapshot=snap, scope=scope, files=files)


def pure_source(t: Tables, chosen: DataFrame) -> Source:
    """Sync source where every chosen root is reconciled, an empty listing emptying it."""
    snap = materialize(snapshot_of(chosen_files(t, chosen)))
    return Source(chosen=chosen, snapshot=snap, scope=chosen.select("root"))


def latest_mirror_source(t: Tables) -> Source:
    return guarded_source(t, latest_markers(t, MIRROR))


def first_mirror_source(t: Tables) -> Source:
    return pure_source(t, materialize(first_usable_markers(t, MIRROR)))


def touch_batch(t: Tables, chosen: DataFrame) -> DataFrame:
    """Distinct regular files of the chosen touch listings as (root, name, stem, ext, run_ts)."""
    ents = listing.distinct_entries(entries_of(t, chosen), ["snapshot_id", "root", "name",
                                                             "is_file"])
    files = listing.split_names(listing.regular_files(ents))
    return materialize(files.join(chosen.select("snapshot_id", "run_ts"), "snapshot_id").select(
        "root", "snapshot_id", "name", "stem", "ext", "run_ts"))
