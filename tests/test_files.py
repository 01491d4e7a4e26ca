"""Scanning, purging and publishing against real files in a fresh folder."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tests.conftest import data_dir
from tidemark.plans import ingest
from tidemark.plans import purge as plans_purge
from tidemark.plans import share as plans_share
from tidemark.sinks import purge
from tidemark.sinks.versioned import VersionedTable

NAMES = ["10.jpg", "007.jpg", "11", "12.", ".15", "_16.jpg", "17 .jpg", "18\t.jpg", "19\n.jpg",
         "Thumbs.db", "١٢.jpg", "empty", "k=1"]


def _make_share(folder):
    mt = datetime(2026, 3, 1, 12, 0, 0, 123456, tzinfo=timezone.utc)
    ns = int(mt.timestamp()) * 1_000_000_000 + 123456 * 1000
    for n in NAMES[:-1]:
        p = os.path.join(folder, n)
        open(p, "wb").close()
        os.utime(p, ns=(ns, ns))
    os.makedirs(os.path.join(folder, "k=1"))
    open(os.path.join(folder, "k=1", "6.jpg"), "wb").close()
    os.symlink(os.path.join(folder, "10.jpg"), os.path.join(folder, "link.jpg"))
    os.symlink(os.path.join(folder, "gone.jpg"), os.path.join(folder, "broken.jpg"))
    return mt.replace(tzinfo=None)


def test_purge_dry_run_then_delete(spark, scratch):
    share = os.path.join(scratch, "share")
    os.makedirs(share)
    _make_share(share)
    manifest = spark.createDataFrame(
        [("/mnt/a", n, share) for n in [".15", "_16.jpg", "Thumbs.db", "never-there.jpg"]],
        "root string, name string, path string")
    dry = purge.purge_files(spark, manifest, os.path.join(scratch, "dry"))
    assert {r["status"] for r in dry.collect()} == {"would_delete"}
    assert os.path.exists(os.path.join(share, ".15"))
    os.chmod(share, 0o555)
    try:
        blocked = purge.purge_files(spark, manifest, os.path.join(scratch, "blocked"),
                                    remove=os.remove)
        statuses = {r["name"]: r["status"] for r in blocked.collect()}
    finally:
        os.chmod(share, 0o755)
    if os.geteuid() != 0:
        assert statuses[".15"] == "error" and statuses["never-there.jpg"] == "deleted"
    done = purge.purge_files(spark, manifest, os.path.join(scratch, "run1"), remove=os.remove)
    again = purge.purge_files(spark, manifest, os.path.join(scratch, "run2"), remove=os.remove)
    for out in (done, again):
        assert {r["status"] for r in out.collect()} == {"deleted"}
    assert not os.path.exists(os.path.join(share, ".15"))
    assert os.path.exists(os.path.join(share, "10.jpg"))


def test_failed_publish_keeps_previous_version(spark, scratch):
    vt = VersionedTable(spark, os.path.join(scratch, "catalog"))
    first = spark.createDataFrame([("/r", 1, "jpg", datetime(2026, 1, 1))], schemas.IMAGE_CATALOG)
    vt.publish({"catalog": first})
    broken = first.withColumn("product_id", F.expr("assert_true(false)").cast("bigint"))
    with pytest.raises(Exception):
        vt.publish({"catalog": broken})
    assert vt.latest_version() == 1
    assert vt.read("catalog").count() == 1
    # The failed attempt's folder is skipped, never overwritten.
    assert vt.publish({"catalog": first.unionByName(first)}) == 3
    assert vt.versions() == [1, 3] and vt.read("catalog").count() == 2


def test_superseded_versions_are_those_no_kept_version_needs(spark, scratch):
    vt = VersionedTable(spark, os.path.join(scratch, "catalog"))
    assert vt.superseded() == []
    row = spark.createDataFrame([("/r", 1, "jpg", datetime(2026, 1, 1))], schemas.IMAGE_CATALOG)
    for _ in range(3):
        vt.publish({"catalog": row})
    assert vt.superseded() == [vt.version_path(1), vt.version_path(2)]
    assert vt.superseded(keep=2) == [vt.version_path(1)] and vt.superseded(keep=9) == []
    # Written without a commit record: the write may still be running until a later commit.
    row.write.parquet(vt.version_path(4, "catalog"))
    assert vt.version_path(4) not in vt.superseded()
    vt.publish({"catalog": row})
    assert vt.superseded(keep=2) == [vt.version_path(v) for v in (1, 2, 4)]
    with pytest.raises(ValueError):
        vt.superseded(keep=0)


def test_bucketed_publish_rewrites_only_touched_buckets(spark, scratch):
    from tidemark.sinks.versioned import BucketedTable

    bt = BucketedTable(spark, os.path.join(scratch, "bucketed"), buckets=8)
    rows = [(f"/r{i}", i, "jpg", datetime(2026, 1, 1)) for i in range(20)]
    bt.publish("catalog", spark.createDataFrame(rows, schemas.IMAGE_CATALOG), None)
    first = bt._map()
    root = spark.createDataFrame([("/r3",)], "root string")
    touched = [r[0] for r in root.select(bt.bucket_of(F.col("root"))).collect()]
    current = bt.read("catalog", schemas.IMAGE_CATALOG, touched)
    changed = current.withColumn("ext", F.when(F.col("root") == "/r3", "png")
                                 .otherwise(F.col("ext")))
    v = bt.publish("catalog", changed, touched)
    second = bt._map()
    assert {b for b in second if second[b] == v} == {str(b) for b in touched}
    assert {b: n for b, n in second.items() if b not in {str(t) for t in touched}} == \
        {b: n for b, n in first.items() if b not in {str(t) for t in touched}}
    got = {r["root"]: r["ext"] for r in bt.read("catalog", schemas.IMAGE_CATALOG).collect()}
    assert len(got) == 20 and got["/r3"] == "png" and got["/r4"] == "jpg"
    # The other buckets' rows still lie in the first version's folder.
    assert bt.store.superseded() == []
    bt.publish("catalog", bt.read("catalog", schemas.IMAGE_CATALOG), None)
    assert bt.store.superseded() == [bt.store.version_path(1), bt.store.version_path(2)]


def test_purge_returns_entries_of_roots_without_a_folder(spark, scratch):
    folders = spark.createDataFrame([], "root string, path string")
    manifest = spark.createDataFrame([("/mnt/gone", "a b.jpg")], "root string, name string")
    out = plans_purge.purge_folders(spark, folders, manifest, remove=os.remove,
                                    work=os.path.join(scratch, "work"))
    assert [tuple(r) for r in out.collect()] == [("/mnt/gone", "a b.jpg", "deleted", None)]


def test_share_sync_and_ingest_run_again_with_the_same_paths(spark, scratch):
    share, store, reports = (os.path.join(scratch, x) for x in ("share", "store", "reports"))
    os.makedirs(share)
    folders = spark.createDataFrame([("/mnt/a", share)], "root string, path string")
    empty = spark.createDataFrame([], schemas.IMAGE_CATALOG)
    for codes in ([1], [1, 2]):
        open(os.path.join(share, f"{codes[-1]}.jpg"), "wb").close()
        got = plans_share.mirror_sync_from_share(spark, folders, empty, store, reports)
        assert sorted(r["product_id"] for r in got.collect()) == codes
    assert len(os.listdir(reports)) == 2
    first, second = (ingest.listing_ingest(spark, data_dir("sf0.001"), os.path.join(scratch, "out")).count()
                     for _ in range(2))
    assert first == second > 0
