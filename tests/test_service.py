"""The hourly service against running it hour by hour in plain Python."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import plain_sync
from tidemark import schemas
from tidemark.functions import localtime


def plain_service(base):
    """Log of all runs and the final catalog rows."""
    listings, held = plain_sync.Listings(base), plain_sync.catalog(base)
    markers = [m for m in listings.markers if listings.modes.get(m[2]) == "mirror"]
    taken, log = {}, set()
    for run in plain_sync.hourly_runs(markers[0][0], markers[-1][0]):
        newest = {}
        for arrived, snapshot, root, _ in markers:
            if arrived <= run:
                newest[root] = max(snapshot, newest.get(root, -1))
        for root, snapshot in newest.items():
            if snapshot <= taken.get(root, -1):
                continue
            taken[root] = snapshot
            files = listings.newest(snapshot)
            counts = {}
            if files:
                held[root], counts = plain_sync.mirror(held[root], files)
            log.add((run, root, snapshot, "failed" if files is None else "applied" if files else "empty",
                     *(counts.get(k, 0) for k in ("inserts", "updates", "deletes"))))
    return log, sorted(((root, *r) for root, rows in held.items() for r in rows), key=repr)


def tables(base, target, arrived_by):
    """The tables of ``base`` below ``target``, with the markers that have arrived."""
    os.makedirs(target, exist_ok=True)
    for name in schemas.TABLES:
        if not os.path.lexists(f"{target}/{name}.parquet") and name != "snapshot_markers":
            os.symlink(f"{base}/{name}.parquet", f"{target}/{name}.parquet")
    markers = pd.read_parquet(f"{base}/snapshot_markers.parquet")
    markers[markers["arrived_at"] <= arrived_by].to_parquet(f"{target}/snapshot_markers.parquet",
                                                           coerce_timestamps="us")


def test_runs_start_at_full_hours_of_the_window(spark):
    cases = [("2026-03-02 10:00:00", "2026-03-02 10:00:00"), ("2026-03-02 09:59:59", "2026-03-02 10:00:00"),
             ("2026-03-02 10:00:00.000001", "2026-03-02 11:00:00"), ("2026-03-02 21:00:00", "2026-03-02 21:00:00"),
             ("2026-03-02 21:00:01", "2026-03-03 10:00:00"), ("2026-03-02 02:00:00", "2026-03-02 10:00:00")]
    got = spark.createDataFrame(cases, "a string, b string").select(
        localtime.next_run(F.col("a").cast("timestamp_ntz")), F.col("b").cast("timestamp_ntz")).collect()
    assert [r[0] for r in got] == [r[1] for r in got]
