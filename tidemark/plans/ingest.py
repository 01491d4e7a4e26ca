"""Listing ingest: load raw listings, keep complete and sound ones, quarantine the rest.

Output is a clean listing table (one row per snapshot_id and name, values as
stored, with the marker's run time) plus a quarantine table of the listings
left out and why: ``no_marker`` (never completed) or ``failed`` (a regular
file vanished while it was listed).  Both are published together as a
version, so a further run replaces them for readers; the clean table is returned read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.operators import listing
from tidemark.operators import markers as mk
from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.tables import Tables

log = logging.getLogger("tidemark.ingest")

CLEAN_COLUMNS = ["snapshot_id", "root", "name", "is_file", "kind", "mtime", "run_ts"]


def listing_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the clean listing table and the quarantine; return the clean table."""
    t = Tables(spark, base)
    dest = out or work_dir(spark, "listings")
    runs = mk.distinct_markers(t.markers).select("snapshot_id", "run_ts").distinct()
    failed = listing.failed_snapshots(t.entries)
    ids = t.entries.select("snapshot_id", "root").distinct()
    quarantine = (ids.join(runs, "snapshot_id", "left")
                  .join(failed.withColumn("_failed", F.lit(True)), "snapshot_id", "left")
                  .where(F.col("run_ts").isNull() | F.col("_failed").isNotNull())
                  .select("snapshot_id", "root",
                          F.when(F.col("run_ts").isNull(), F.lit("no_marker"))
                          .otherwise(F.lit("failed")).alias("reason")))
    clean = (t.entries.join(runs, "snapshot_id")
             .join(failed, "snapshot_id", "left_anti")
             .select(*CLEAN_COLUMNS)
             .repartition(*listing.LISTING_KEY)
             .distinct())
    table = VersionedTable(spark, dest)
    version = table.publish({"clean": clean, "quarantine": quarantine})
    log.info("listing ingest: clean and quarantine tables in version %d of %s", version, dest)
    clean_schema = T.StructType([*schemas.DIR_ENTRIES.fields,
                                 T.StructField("run_ts", T.TimestampNTZType(), False)])
    return table.read("clean", clean_schema)
