"""Staging table: the deduplicated snapshot of a run, replaced as a whole each run.

The staging write is its own commit: after it succeeds the staging table holds
exactly this run's snapshot, and the reconcile step reads it back, so the
non-empty guard, the counts and the merge all see the same rows.  A Parquet
staging table is a :class:`VersionedTable`, so each run's content replaces the
previous one for readers without rewriting files in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark import schemas
from tidemark.sinks.versioned import VersionedTable

STAGING_COLUMNS = ["root", "product_id", "ext", "updated_at"]


def write_staging(snapshot: DataFrame, location: str) -> DataFrame:
    """Replace the Parquet staging table at ``location`` (one commit); return it read back."""
    vt = VersionedTable(snapshot.sparkSession, location)
    vt.publish({"staging": snapshot.select(*STAGING_COLUMNS)}, {"kind": "staging"})
    return vt.read("staging", schemas.IMAGE_CATALOG)
