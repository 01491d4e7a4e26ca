"""Jobs over several shares, on made-up listings with ties, odd names and missing values."""

import os
from datetime import datetime, timedelta

import pytest

from tidemark import schemas
from tidemark.plans import mirror, shares

T0 = datetime(2026, 3, 1, 12)
OLD, NEW = T0 - timedelta(days=2), T0 - timedelta(days=1, microseconds=5)

# snapshot_id, root, name, is_file, mtime
ENTRIES = [
    (1, "/a", "7.jpg", True, OLD), (1, "/a", "8.jpg", True, NEW), (1, "/a", "9.png", True, OLD),
    (2, "/b", "007.jpg", True, NEW), (2, "/b", "7.JPG", True, NEW), (2, "/b", "8.jpg", True, NEW),
    (2, "/b", "١٠", True, OLD), (2, "/b", "11.gif", False, None), (2, "/b", "notes.txt", True, NEW),
    (3, "/c", "7.jpg", True, NEW), (3, "/c", "12.", True, OLD), (3, "/c", "12.", True, OLD),
    (4, "/c", "7.jpg", True, None), (4, "/c", "99.jpg", True, NEW),  # a failed listing
    (5, "/b", "junk.jpg", True, NEW),  # nothing accepted
    (6, "/a", "77.jpg", True, NEW),  # never completed
    (7, "/t", "7.jpg", True, T0)]  # not a mirror root


@pytest.fixture()
def base(spark, scratch):
    tables = {
        "share_roots": [(r, "touch" if r == "/t" else "mirror", None) for r in ("/a", "/b", "/c", "/d", "/t")],
        "snapshot_markers": [(i, r, T0, T0) for i, r in
                             ((1, "/a"), (2, "/b"), (3, "/c"), (4, "/c"), (5, "/b"), (7, "/t"), (8, "/d"))],
        "dir_entries": [(i, r, n, f, "file" if f else "dir", m) for i, r, n, f, m in ENTRIES],
        "image_catalog": [("/a", 7, None, OLD), ("/a", 7, "png", None), ("/a", None, "jpg", OLD),
                          ("/a", 50, "jpg", OLD)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(
            os.path.join(scratch, f"{name}.parquet"))
    return scratch


def test_merged_catalog_names_the_newest_picture(spark, base, scratch):
    want = {(7, "/b", "007.jpg", "jpg", NEW), (8, "/a", "8.jpg", "jpg", NEW), (9, "/a", "9.png", "png", OLD),
            (10, "/b", "١٠", None, OLD), (12, "/c", "12.", None, OLD)}
    for _ in range(2):
        rows = shares.merged_share_catalog(spark, base, f"{scratch}/merged").collect()
        assert len(rows) == len(want) and set(map(tuple, rows)) == want


def test_older_pictures_are_to_be_refreshed(spark, base):
    assert [tuple(r) for r in shares.share_refresh_plan(spark, base).collect()] == [
        ("/a", 7, "7.jpg", OLD, "/b", "007.jpg", NEW)]


def test_links_without_a_file(spark, base):
    # The latest listings of /b and /c change nothing.  In /a, 7 keeps a row without extension
    # and one whose png became jpg; only the first leads nowhere.
    assert [tuple(r) for r in mirror.unresolved_image_links(spark, base).collect()] == [
        ("/a", 7, None, "7", "7.jpg")]


def test_links_follow_names_byte_for_byte(spark, base, scratch):
    spark.createDataFrame([(2, "/b", T0, T0)], schemas.SNAPSHOT_MARKERS).write.mode("overwrite").parquet(
        f"{base}/snapshot_markers.parquet")
    assert {tuple(r) for r in mirror.unresolved_image_links(spark, base).collect()} == {
        ("/b", 7, "jpg", "7.jpg", "007.jpg"), ("/b", 10, None, "10", "١٠")}
