"""Reports and streams against plain Python over the same tables."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import plain_sync
from tests.conftest import data_dir
from tidemark import schemas
from tidemark.plans import approx, history, listings, mirror, purge
from tidemark.sinks import staging
from tidemark.sinks.versioned import VersionedTable
from tidemark.streaming import jobs

BASE = data_dir("sf0.001")


@pytest.fixture(scope="module")
def tables():
    return plain_sync.Listings(BASE)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def latest(tables, mode=None):
    """Each root's newest complete listing and when it ran."""
    found = {}
    for _, snapshot, root, run in tables.markers:
        if mode in (None, tables.modes.get(root)):
            found[root] = max((snapshot, run), found.get(root, (-1, run)))
    return found


def is_rejected(name):
    return plain_sync.product(name) is None


def test_updates_that_go_back_in_time(spark, tables):
    held, want = plain_sync.catalog(BASE), Counter()
    for _, snapshot, root, _ in tables.qualifying("mirror"):
        if files := tables.newest(snapshot):
            for code, ext, at in held[root]:
                if code in files and at and files[code][1] < at:
                    want[snapshot, root, code, at, files[code][1]] += 1
            held[root], _ = plain_sync.mirror(held[root], files)
    assert rows(history.timestamp_regressions(spark, BASE)) == want and want


def test_stream_inside_the_window(spark, tables):
    held, last = plain_sync.catalog(BASE), {}
    for _, snapshot, root, run in tables.markers:
        inside = 7 <= (run - timedelta(hours=3)).hour < 19  # São Paulo is three hours behind UTC
        if inside and tables.modes.get(root) == "mirror" and snapshot > last.get(root, -1):
            last[root] = snapshot
            if files := tables.newest(snapshot):
                held[root], _ = plain_sync.mirror(held[root], files)
    want = Counter((root, *r) for root, kept in held.items() for r in kept)
    assert rows(jobs.mirror_sync_in_window_stream(spark, BASE)) == want


def test_rejected_files_of_the_stream(spark, tables):
    want = Counter((snapshot, root, name) for _, snapshot, root, _ in tables.qualifying("mirror")
                   for name in tables.files.get(snapshot, {}) if is_rejected(name))
    got = jobs.reject_stream(spark, BASE)
    assert rows(got.select("snapshot_id", "root", "name")) == want
    digits = {r["name"] for r in got.where("reason = 'key_overflow'").collect()}
    assert all(plain_sync.split(name)[0].isdecimal() for name in digits)


def test_sketches_are_close(spark, tables):
    complete = {snapshot: root for _, snapshot, root, _ in tables.markers}
    products, extensions = defaultdict(set), Counter()
    for snapshot, root in complete.items():
        for name in tables.files.get(snapshot, {}):
            if not is_rejected(name):
                products[root].add(plain_sync.product(name))
                extensions[(plain_sync.split(name)[1] or "").lower() or None] += 1
    for r in approx.approx_distinct_products(spark, BASE).collect():
        exact = len(products[r["root"]])
        assert abs(r["products_estimate"] - exact) <= max(1, 0.03 * exact)
    top = approx.approx_top_extensions(spark, BASE).collect()
    assert [r["files_estimate"] for r in top] == [n for _, n in extensions.most_common(5)]
    ages = {root: sorted((run - at).total_seconds() for name, at in tables.files.get(snapshot, {}).items()
                         if at and not is_rejected(name)) for root, (snapshot, run) in latest(tables).items()}
    got = {r["root"]: r for r in approx.approx_file_age_quantiles(spark, BASE).collect()}
    assert set(got) == {root for root, a in ages.items() if a}
    for root, r in got.items():
        assert r["n"] == len(ages[root])
        assert r["p50_age"] == pytest.approx(ages[root][math.ceil(r["n"] / 2) - 1])


def test_counts_per_listing_and_clean_up_totals(spark, tables):
    entries = defaultdict(set)
    for e in plain_sync.rows(BASE, "dir_entries"):
        entries[e["snapshot_id"]].add(e["name"])
    want = set()
    for snapshot, root in {(m[1], m[2]) for m in tables.markers}:
        files = tables.files.get(snapshot, {})
        accepted = [plain_sync.product(name) for name in files if not is_rejected(name)]
        want.add((snapshot, root, len(entries[snapshot]), len(files), len(accepted),
                  len(files) - len(accepted), len(set(accepted))))
    assert {tuple(r) for r in listings.run_counts(spark, BASE).collect()} == want
    totals = {(root, snapshot, sum(not (s := plain_sync.split(name)[0].strip()) or not s.isdigit()
                                   for name in tables.files.get(snapshot, {})), "dry_run")
              for root, (snapshot, _) in latest(tables).items()}
    assert {tuple(r) for r in purge.purge_summary(spark, BASE).collect()} == totals


def test_staging_holds_the_last_run_only(spark, tables, scratch):
    old = spark.createDataFrame([("/old", 1, "jpg", None)], schemas.IMAGE_CATALOG)
    assert staging.write_staging(old, f"{scratch}/staging").count() == 1
    want = Counter((root, code, ext, at) for root, (snapshot, _) in latest(tables, "mirror").items()
                   for code, (ext, at, _) in (tables.newest(snapshot) or {}).items())
    assert rows(mirror.write_staging(spark, BASE, f"{scratch}/staging")) == want


def test_latest_sync_keeps_its_totals(spark, scratch, tables):
    mirror.mirror_sync_latest(spark, BASE, store=f"{scratch}/catalog")
    accepted = staged = 0
    for snapshot, _ in latest(tables, "mirror").values():
        newest = tables.newest(snapshot)
        if newest:  # neither failed nor without an accepted file
            staged += len(newest)
            accepted += sum(not is_rejected(name) for name in tables.files[snapshot])
    meta = VersionedTable(spark, f"{scratch}/catalog").meta()
    assert (meta["accepted_files"], meta["staged_products"]) == (accepted, staged)
    assert accepted > staged > 0
