"""Streams give the batch replay's result, also when split into micro-batches and restarted."""

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark import schemas
from tidemark.plans import history
from tidemark.sinks.versioned import VersionedTable
from tidemark.streaming import jobs


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _split_markers(spark, base, folder, parts):
    """Write the markers as ``parts`` files in arrival order, oldest file first."""
    m = spark.read.schema(schemas.SNAPSHOT_MARKERS).parquet(f"{base}/snapshot_markers.parquet")
    rows = sorted(m.collect(), key=lambda r: (r["arrived_at"], r["snapshot_id"]))
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        spark.createDataFrame(chunk, schemas.SNAPSHOT_MARKERS).toPandas().to_parquet(
            p, coerce_timestamps="us", allow_truncated_timestamps=False)
        t = time.time() - 1000 + i
        os.utime(p, (t, t))
        paths.append(p)
    return paths


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_mirror_stream_equals_batch_replay(spark, dataset):
    base = data_dir(dataset)
    got = jobs.mirror_sync_stream(spark, base)
    assert _rows(got) == _rows(history.mirror_stream_result(spark, base))


def test_mirror_stream_resumes_after_restart(spark, scratch):
    base = data_dir("sf0.01")
    src = os.path.join(scratch, "markers")
    later = os.path.join(scratch, "later")
    os.makedirs(src)
    os.makedirs(later)
    paths = _split_markers(spark, base, later, 4)
    store, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")
    for p in paths[:2]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    jobs.mirror_sync_stream(spark, base, markers=src, store=store, checkpoint=ck,
                            files_per_trigger=1)
    first = VersionedTable(spark, store).latest_version()
    for p in paths[2:]:
        os.rename(p, os.path.join(src, os.path.basename(p)))
    got = jobs.mirror_sync_stream(spark, base, markers=src, store=store, checkpoint=ck,
                                  files_per_trigger=1)
    vt = VersionedTable(spark, store)
    assert first == 3 and vt.latest_version() == 5
    assert _rows(got) == _rows(history.mirror_stream_result(spark, base))
    progress = vt.read("progress").where(F.col("last_applied_snapshot_id").isNotNull())
    assert progress.count() > 0


def test_replayed_epoch_is_skipped(spark, scratch):
    base = data_dir("sf0.001")
    store, ck = os.path.join(scratch, "store"), os.path.join(scratch, "ck")
    jobs.mirror_sync_stream(spark, base, store=store, checkpoint=ck)
    vt = VersionedTable(spark, store)
    before = vt.latest_version()
    # A second run over the same checkpoint finds no new markers and publishes nothing.
    jobs.mirror_sync_stream(spark, base, store=store, checkpoint=ck)
    assert vt.latest_version() == before


def test_append_streams_cover_every_qualifying_marker(spark):
    base = data_dir("sf0.001")
    counts = jobs.run_counts_stream(spark, base)
    assert counts.count() == counts.select("snapshot_id").distinct().count()
    purge = jobs.purge_stream(spark, base)
    assert purge.where(F.col("status") != "would_delete").count() == 0


@pytest.mark.parametrize("job", [jobs.touch_sync_stream, jobs.run_counts_stream])
def test_new_checkpoint_on_the_same_store_loses_no_marker(spark, scratch, job):
    base = data_dir("sf0.001")
    folder = os.path.join(scratch, "markers")
    later = os.path.join(scratch, "later")
    os.makedirs(folder)
    os.makedirs(later)
    second = _split_markers(spark, base, later, 2)[1]
    first = _split_markers(spark, base, folder, 2)
    os.rename(first[1], os.path.join(scratch, "held-back"))
    store = os.path.join(scratch, "store")
    job(spark, base, markers=folder, store=store, checkpoint=os.path.join(scratch, "one")).count()
    os.rename(second, first[1])
    got = job(spark, base, markers=folder, store=store, checkpoint=os.path.join(scratch, "two"))
    assert _rows(got) == _rows(job(spark, base))
