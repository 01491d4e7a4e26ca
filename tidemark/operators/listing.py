"""Listing operators: from raw directory entries to typed product records.

A *listing* is every ``dir_entries`` row of one ``snapshot_id``.  It is
*complete* when ``snapshot_markers`` holds that id, and *failed* when a regular
file in it has no modification time (the file vanished while it was listed).
Sync jobs apply only complete listings; mirror jobs also skip failed ones.

Everything here is a narrow transformation or a key-wise join/aggregate, so
Catalyst keeps filters and column pruning next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import names

LISTING_KEY = ["snapshot_id", "name"]
ENTRIES_PER_TASK = 500_000
# What jobs over regular files need; leaves out ``kind`` so the scan never reads it.
FILE_COLUMNS = ["snapshot_id", "root", "name", "is_file", "mtime"]


def marker_ids(markers: DataFrame) -> DataFrame:
    """Distinct ``snapshot_id`` values that have a marker."""
    return markers.select("snapshot_id").distinct()


def entries_for(entries: DataFrame, ids: DataFrame) -> DataFrame:
    """Entries of the listings in ``ids`` (a ``snapshot_id`` column).

    The ids go to every task: one number per listing, thousands of times fewer than entries.
    A join that shuffles by listing would sort all entries of a large share in one task.
    """
    wanted = ids.select("snapshot_id").distinct()
    return entries.join(F.broadcast(wanted), "snapshot_id", "left_semi")


def complete_entries(entries: DataFrame, markers: DataFrame, distinct: bool = True,
                     columns: list[str] | None = None) -> DataFrame:
    """Entries of listings that have a marker; one row per (snapshot_id, name) if ``distinct``.

    Rows with the same snapshot_id and name are copies left by listing retries,
    so a plain ``distinct`` keeps one row per (snapshot_id, name).  It plans as
    a hash aggregate on the row itself, cheaper than ``dropDuplicates`` on the
    key, whose ``first()`` of string columns forces a sort-based aggregate.
    Listings are selected with :func:`entries_for`.
    """
    out = entries_for(entries, marker_ids(markers))
    if columns:
        out = out.select(*columns)
    return distinct_entries(out) if distinct else out


def tasks_for(entries: DataFrame) -> int:
    """Number of tasks that gives each about half a million entries, however large the table is.

    The row count comes from the file footers.  Without a number, Spark joins partitions by
    their compressed size, and a task would hold many times as many short rows.
    """
    return max(entries.sparkSession.sparkContext.defaultParallelism,
               -(-entries.count() // ENTRIES_PER_TASK))


def distinct_entries(entries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (snapshot_id, name): repeated listing rows are exact copies.

    ``columns`` (which must include snapshot_id and name) are kept; projecting
    first lets Catalyst prune the other columns from the scan.  Rows are dealt out by
    the full key, so a large listing spreads over all tasks.
    """
    return (entries.select(*columns) if columns else entries).repartition(*LISTING_KEY).distinct()


def failed_snapshots(entries: DataFrame) -> DataFrame:
    """``snapshot_id`` of listings holding a regular file with a NULL mtime."""
    return (entries.where(F.col("is_file") & F.col("mtime").isNull())
            .select("snapshot_id").distinct())


def regular_files(listing: DataFrame) -> DataFrame:
    """Regular files and links to files; directories and broken links are dropped."""
    return listing.where(F.col("is_file"))


def split_names(files: DataFrame, name: str = "name") -> DataFrame:
    """Add ``stem`` and ``ext`` (as written, NULL when empty)."""
    return files.withColumns({"stem": names.stem(name), "ext": names.extension(name)})


def with_acceptance(files: DataFrame) -> DataFrame:
    """Add ``product_id`` (NULL when rejected) and ``reason`` (NULL when accepted).

    Expects ``stem``; adds it from ``name`` when missing.
    """
    if "stem" not in files.columns:
        files = split_names(files)
    return files.withColumns({
        "product_id": names.product_id("stem"),
        "reason": names.reject_reason("stem"),
    })


def numeric_files(files: DataFrame) -> DataFrame:
    """Files whose untrimmed stem is a decimal number within BIGINT (any extension)."""
    if "stem" not in files.columns:
        files = split_names(files)
    return files.where(names.product_id("stem").isNotNull()).withColumn(
        "product_id", names.product_id("stem"))


def rejected_files(files: DataFrame) -> DataFrame:
    """Files the numeric-name test drops, with ``reason``; the complement of numeric_files."""
    if "stem" not in files.columns:
        files = split_names(files)
    return files.where(names.product_id("stem").isNull()).withColumn(
        "reason", names.reject_reason("stem"))


def typed_records(files: DataFrame) -> DataFrame:
    """Accepted files as ``product_id``, lower-case ``ext`` and ``updated_at`` (= mtime).

    Keeps every other input column (``snapshot_id``, ``root``, ``name`` ...).
    """
    return (numeric_files(files).withColumn("ext", F.lower("ext"))
            .withColumnRenamed("mtime", "updated_at"))


def purge_candidates(files: DataFrame) -> DataFrame:
    """Files the clean-up removes: stripped stem empty or not all digits."""
    if "stem" not in files.columns:
        files = split_names(files)
    return files.where(names.is_purge_candidate("stem"))


def accepted_counts(files: DataFrame, group: list[str]) -> DataFrame:
    """Per group: regular files, accepted files and distinct products (one pass)."""
    acc = with_acceptance(files)
    return acc.groupBy(*group).agg(
        F.count(F.lit(1)).alias("regular_files"),
        F.count("product_id").alias("accepted_files"),
        F.count_distinct("product_id").alias("products"),
    )
