"""Hand-written cases for the name, time, mirror and touch rules, odd rows included."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.functions import localtime, names
from tidemark.operators import listing, mirror, touch
from tidemark.operators.dedup import latest_per_key

# name, stem, ext, product_id (None = rejected), reason, purge candidate
NAME_CASES = [
    ("10.jpg", "10", "jpg", 10, None, False),
    ("10.PNG", "10", "PNG", 10, None, False),
    ("007.jpg", "007", "jpg", 7, None, False),
    ("11", "11", None, 11, None, False),
    ("12.", "12", None, 12, None, False),
    ("13.txt", "13", "txt", 13, None, False),
    ("14.jpg.bak", "14.jpg", "bak", None, "non_numeric", True),
    (".15", ".15", None, None, "non_numeric", True),
    ("_16.jpg", "_16", "jpg", None, "non_numeric", True),
    ("17 .jpg", "17 ", "jpg", None, "non_numeric", False),
    ("18\t.jpg", "18\t", "jpg", None, "non_numeric", False),
    ("19\n.jpg", "19\n", "jpg", None, "non_numeric", False),
    ("20 (1).jpg", "20 (1)", "jpg", None, "non_numeric", True),
    ("-21.jpg", "-21", "jpg", None, "non_numeric", True),
    ("+5.jpg", "+5", "jpg", None, "non_numeric", True),
    ("Thumbs.db", "Thumbs", "db", None, "non_numeric", True),
    ("١٢.jpg", "١٢", "jpg", 12, None, False),
    ("０7.png", "０7", "png", 7, None, False),
    ("².jpg", "²", "jpg", None, "non_numeric", False),
    ("²123.jpg", "²123", "jpg", None, "non_numeric", False),
    ("99999999999999999999.jpg", "99999999999999999999", "jpg", None, "key_overflow", False),
    ("9223372036854775807.jpg", "9223372036854775807", "jpg", 9223372036854775807, None, False),
    ("..a", "..a", None, None, "non_numeric", True),
    ("", "", None, None, "non_numeric", True),
    (" 9.jpg", " 9", "jpg", None, "non_numeric", False),
    ("été.jpg", "été", "jpg", None, "non_numeric", True),
    ("0" * 50 + "7.jpg", "0" * 50 + "7", "jpg", 7, None, False),
]


def test_name_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in NAME_CASES], "name string")
    out = df.select(
        "name", names.stem("name").alias("stem"), names.extension("name").alias("ext"),
    ).select("name", "stem", "ext", names.product_id("stem").alias("pid"),
             names.reject_reason("stem").alias("reason"),
             names.is_purge_candidate("stem").alias("purge"))
    got = {r["name"]: (r["stem"], r["ext"], r["pid"], r["reason"], r["purge"])
           for r in out.collect()}
    for name, stem, ext, pid, reason, purge in NAME_CASES:
        assert got[name] == (stem, ext, pid, reason, purge), name


def test_no_alias_is_ruled_out_by_its_name(spark):
    df = listing.split_names(spark.createDataFrame([(c[0],) for c in NAME_CASES], "name string"))
    found = {r["name"]: r["possible"] for r in df.select(
        "name", names.may_be_alias("name").alias("possible")).collect()}
    for name, stem, _, pid, _, _ in NAME_CASES:
        assert found[name] or pid is None or stem == str(pid), name
    assert not found["10.jpg"]


def test_purge_candidates_are_rejected_files(spark):
    df = listing.split_names(spark.createDataFrame([(c[0],) for c in NAME_CASES], "name string"))
    purge = {r["name"] for r in listing.purge_candidates(df).collect()}
    rejected = {r["name"] for r in listing.rejected_files(df).collect()}
    accepted = {r["name"] for r in listing.numeric_files(df).collect()}
    assert purge <= rejected
    assert rejected.isdisjoint(accepted) and rejected | accepted == {c[0] for c in NAME_CASES}


def test_latest_per_key_ties_and_nulls(spark):
    t1, t2 = datetime(2026, 3, 1, 10), datetime(2026, 3, 1, 11)
    rows = [(1, "10.jpg", t1), (1, "10.PNG", t1), (2, "a", None), (2, "b", t1),
            (3, "x", None), (3, "w", None)]
    df = spark.createDataFrame(rows, "product_id bigint, name string, updated_at timestamp_ntz")
    got = {r["product_id"]: r["name"] for r in latest_per_key(df, ["product_id"]).collect()}
    assert got == {1: "10.PNG", 2: "b", 3: "w"}
    shuffled = df.orderBy(F.rand(3)).repartition(3)
    assert {r["product_id"]: r["name"]
            for r in latest_per_key(shuffled, ["product_id"]).collect()} == got
    assert t2 > t1


WINDOW_CASES = [
    (datetime(2024, 1, 10, 9, 59, 59), False, datetime(2024, 1, 10, 7), 1.0),
    (datetime(2024, 1, 10, 10, 0, 0), True, datetime(2024, 1, 10, 7), 0.0),
    (datetime(2024, 1, 10, 21, 59, 59), True, datetime(2024, 1, 10, 18, 59, 59), 0.0),
    (datetime(2024, 1, 10, 22, 0, 0), False, datetime(2024, 1, 11, 7), 43200.0),
    (datetime(2024, 1, 11, 3, 0, 0), False, datetime(2024, 1, 11, 7), 25200.0),
    (datetime(2024, 1, 31, 23, 30, 0, 500000), False, datetime(2024, 2, 1, 7), 37799.5),
    (datetime(2018, 11, 3, 23, 0, 0), False, datetime(2018, 11, 4, 7), 39600.0),
]


def test_operating_window(spark):
    df = spark.createDataFrame([(c[0],) for c in WINDOW_CASES], "run_ts timestamp_ntz")
    got = {r["run_ts"]: (r["in_window"], r["next_open"], r["wait_seconds"])
           for r in localtime.with_operating_window(df).collect()}
    for ts, inside, nxt, wait in WINDOW_CASES:
        assert got[ts] == (inside, nxt, pytest.approx(wait)), ts


def test_local_text(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 10, 10),), (datetime(2024, 1, 10, 10, 0, 0, 5),),
                                (datetime(2018, 11, 4, 12),)], "run_ts timestamp_ntz")
    got = [r["local_text"] for r in localtime.with_local_time(df).orderBy("run_ts").collect()]
    assert got == ["2018-11-04T10:00:00-02:00", "2024-01-10T07:00:00-03:00",
                   "2024-01-10T07:00:00.000005-03:00"]


T1, T2 = datetime(2026, 1, 1, 8), datetime(2026, 1, 2, 8)
CAT_SCHEMA = "root string, product_id bigint, ext string, updated_at timestamp_ntz"
MIRROR_TARGET = [(1, "jpg", T1), (2, "jpg", T1), (3, "jpg", T1), (4, "jpg", T2), (6, "jpg", T1),
                 (7, None, T1), (8, None, T1), (9, "jpg", T1), (10, "jpg", None), (11, "jpg", T1),
                 (11, "png", T1), (None, "jpg", T1)]
MIRROR_SOURCE = [(1, "jpg", T1), (2, "png", T1), (3, "jpg", T2), (4, "jpg", T1), (5, "jpg", T1),
                 (7, "jpg", T1), (8, "jpg", T2), (9, None, T1), (10, "jpg", T1), (11, "jpg", T1)]


def _cat(spark, rows, root="/r"):
    return spark.createDataFrame([(root, *r) for r in rows], CAT_SCHEMA)


@pytest.mark.parametrize("null_safe", [False, True])
def test_mirror_sync_null_rules(spark, null_safe):
    target, source = _cat(spark, MIRROR_TARGET), _cat(spark, MIRROR_SOURCE)
    plan = mirror.change_plan(target, source, null_safe=null_safe)
    actions = Counter((r["product_id"], r["action"]) for r in plan.collect())
    want = {(1, "unchanged"): 1, (2, "update"): 1, (3, "update"): 1, (4, "update"): 1,
            (5, "insert"): 1, (6, "delete"): 1, (8, "update"): 1, (11, "unchanged"): 1,
            (11, "update"): 1, (None, "delete"): 1}
    for k in (7, 9, 10):
        want[(k, "update" if null_safe else "unchanged")] = 1
    assert actions == Counter(want)
    synced = mirror.mirror_sync(target, source, null_safe=null_safe)
    again = mirror.change_plan(synced, source, null_safe=null_safe)
    assert {r["action"] for r in again.collect()} == {"unchanged"}


def _rows(df):
    return Counter(tuple(r)[1:] for r in df.collect())


def test_each_mirror_step(spark):
    target, source = _cat(spark, MIRROR_TARGET), _cat(spark, MIRROR_SOURCE)
    changed = mirror.changed_rows(target, source).select("root", "product_id", "old_ext", "new_ext",
                                                         "old_updated_at", "new_updated_at")
    assert _rows(changed) == Counter([
        (2, "jpg", "png", T1, T1), (3, "jpg", "jpg", T1, T2), (4, "jpg", "jpg", T2, T1),
        (8, None, "jpg", T1, T2), (11, "png", "jpg", T1, T1)])
    assert _rows(mirror.new_rows(target, source)) == Counter([(5, "jpg", T1)])
    assert _rows(mirror.merge_upsert(target, source)) == Counter([
        (1, "jpg", T1), (2, "png", T1), (3, "jpg", T2), (4, "jpg", T1), (5, "jpg", T1),
        (6, "jpg", T1), (7, None, T1), (8, "jpg", T2), (9, "jpg", T1), (10, "jpg", None),
        (11, "jpg", T1), (11, "jpg", T1), (None, "jpg", T1)])
    scope = spark.createDataFrame([("/r",)], "root string")
    gone = Counter([(6, "jpg", T1), (None, "jpg", T1)])
    columns = ["root", "product_id", "ext", "updated_at"]
    removed = mirror.delete_missing(target, source, scope, removed=True).select(columns)
    assert _rows(removed) == gone
    assert _rows(mirror.delete_missing(target, source, scope).select(columns)) == (
        Counter(MIRROR_TARGET) - gone)


def test_mirror_scope_keeps_other_roots(spark):
    target = _cat(spark, MIRROR_TARGET, "/a").unionByName(_cat(spark, MIRROR_TARGET, "/b"))
    source = _cat(spark, MIRROR_SOURCE, "/a")
    scope = spark.createDataFrame([("/a",)], "root string")
    out = mirror.mirror_sync(target, source, scope=scope)
    assert out.where("root = '/b'").count() == len(MIRROR_TARGET)
    empty_scope = spark.createDataFrame([("/a",), ("/b",)], "root string")
    assert mirror.mirror_sync(target, source, scope=empty_scope).where("root = '/b'").count() == 0


def test_touch_upsert_cases(spark):
    run_ts = datetime(2026, 3, 1, 12)
    target = spark.createDataFrame(
        [("/t", "1", "jpg", T1), ("/t", "2", "jpg", T1), ("/t", "3", "jpg", T1),
         ("/t", "5", None, T1)], "root string, stem string, ext string, updated_at timestamp_ntz")
    batch = spark.createDataFrame(
        [("/t", "1.jpg", "1", "jpg", run_ts), ("/t", "2.JPG", "2", "JPG", run_ts),
         ("/t", "4.png", "4", "png", run_ts), ("/t", "4.png", "4", "png", run_ts),
         ("/t", "5", "5", None, run_ts)],
        "root string, name string, stem string, ext string, run_ts timestamp_ntz")
    got = Counter(tuple(r) for r in touch.touch_upsert(target, batch).collect())
    assert got == Counter([("/t", "1", "jpg", run_ts), ("/t", "2", "jpg", T1),
                           ("/t", "2", "JPG", run_ts), ("/t", "3", "jpg", T1),
                           ("/t", "4", "png", run_ts), ("/t", "5", None, T1),
                           ("/t", "5", None, run_ts)])
    safe = Counter(tuple(r) for r in touch.touch_upsert(target, batch, null_safe=True).collect())
    assert safe[("/t", "5", None, run_ts)] == 1 and safe[("/t", "5", None, T1)] == 0


def test_share_size_trend_follows_run_counts(spark):
    import os
    from tidemark.plans import listings

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    trend = listings.share_size_trend(spark, base).toPandas()
    counts = listings.run_counts(spark, base).toPandas()
    assert trend["listings"].sum() == len(counts)
    for root, g in trend.sort_values("local_date").groupby("root"):
        diffs = g["products"].diff().iloc[1:].tolist()
        assert diffs == g["products_change"].iloc[1:].tolist()
        assert g["products_change"].isna().iloc[0]


def test_guard_keeps_the_catalog_for_an_empty_source(spark):
    target = _cat(spark, MIRROR_TARGET)
    empty = _cat(spark, []).where(F.lit(False))
    proposed = mirror.mirror_sync(target, empty, scope=spark.createDataFrame([("/r",)], "root string"))
    assert proposed.count() == 0  # the pure sync empties the root
    kept = mirror.guard_non_empty(target, proposed, empty)
    assert Counter(tuple(r) for r in kept.collect()) == Counter(tuple(r) for r in target.collect())
    source = _cat(spark, MIRROR_SOURCE)
    assert mirror.guard_non_empty(target, proposed, source) is proposed


def test_digits_of_every_script_count_by_value(spark):
    names_ = ["𝟏𝟐.jpg", "𞥑.jpg", "١٢.jpg", "９" * 25 + ".jpg", "²3.jpg"]
    df = spark.createDataFrame([(n,) for n in names_], "name string")
    got = [tuple(r) for r in df.select(names.product_id(names.stem("name")),
                                       names.reject_reason(names.stem("name"))).collect()]
    assert got == [(12, None), (1, None), (12, None), (None, "key_overflow"),
                   (None, "non_numeric")]
