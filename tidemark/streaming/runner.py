"""Marker streams: Structured Streaming over marker files with exactly-once publishing.

Markers land as Parquet files in a folder (or match a glob).  The stream reads
them with the file source and hands each micro-batch to ``foreachBatch``.  The
job computes the new state as ordinary batch DataFrames and publishes it as
one version (catalog streams use a
:class:`tidemark.sinks.versioned.BucketedTable`, so a micro-batch rewrites
only the buckets of the roots it touched), tagged with the micro-batch's epoch
id:

* Spark's checkpoint records which marker files each epoch covered, so a
  restarted query resumes where it stopped;
* markers that come again (the query died after publishing but before Spark
  recorded the commit, or a new checkpoint reads the folder from the start)
  no longer qualify against the stored progress, so no marker is applied twice;
* a failing epoch publishes nothing: the query stops, the catalog stays on
  the previous version, and a restart retries the same epoch.

Each version also stores ``progress`` — per root the greatest snapshot_id seen
and the last one applied — which is how markers of later micro-batches are
qualified against everything that arrived before them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.sinks.versioned import VersionedTable

PROGRESS_SCHEMA = "root string, last_seen_snapshot_id bigint, last_applied_snapshot_id bigint"

# (markers of this micro-batch, epoch id) -> None; computes and publishes the next version,
# recording the epoch id in its commit record.
Apply = Callable[[DataFrame, int], None]


def marker_stream(spark: SparkSession, markers: str, files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Streaming DataFrame of markers from a folder or glob of Parquet files."""
    r = spark.readStream.schema(schemas.SNAPSHOT_MARKERS)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(files_per_trigger))
    return r.parquet(markers)


def empty_progress(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PROGRESS_SCHEMA)


def advance_progress(prior: DataFrame, seen: DataFrame, applied: DataFrame) -> DataFrame:
    """New progress from the prior one, this batch's markers and its applied snapshot ids."""
    s = seen.groupBy("root").agg(F.max("snapshot_id").alias("_seen"))
    a = applied.groupBy("root").agg(F.max("snapshot_id").alias("_applied"))
    j = prior.join(s, "root", "full_outer").join(a, "root", "full_outer")
    return j.select(
        "root",
        F.greatest("last_seen_snapshot_id", "_seen").alias("last_seen_snapshot_id"),
        F.coalesce("_applied", "last_applied_snapshot_id").alias("last_applied_snapshot_id"))


def run(spark: SparkSession, markers: str, checkpoint: str,
        apply: Apply, files_per_trigger: int | None = None, every: str | None = None):
    """Run the stream until all available markers are applied.

    With ``every`` (such as ``"1 hour"``) it looks for new markers at that interval and
    runs until it is stopped.  Returns the ``StreamingQuery``.
    """
    w = (marker_stream(spark, markers, files_per_trigger).writeStream
         .foreachBatch(apply).option("checkpointLocation", checkpoint))
    q = (w.trigger(processingTime=every) if every else w.trigger(availableNow=True)).start()
    q.awaitTermination()
    return q


def read_appended(store: VersionedTable, table: str, schema: str) -> DataFrame:
    """Union of ``table`` over every committed version (append-style streams)."""
    paths = [store.version_path(v, table) for v in store.versions()
             if table in store.meta(v).get("tables", [])]
    if not paths:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(*paths)
