"""Ordered replays equal applying listings one at a time (brute force in plain Python).

Each random root below is an independent case: a small catalog with NULLs and
duplicates, and a sequence of one to six snapshots.  One Spark run covers all
of them.
"""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidemark.operators.replay import mirror_replay, step_counts
from tidemark.operators.touch import touch_replay, touch_upsert

T0 = datetime(2026, 3, 1, 12, 0, 0)
TIMES = [T0 + timedelta(seconds=s, microseconds=m) for s, m in [(0, 0), (0, 500), (1, 0), (7, 0)]]
EXTS = [None, "jpg", "png"]


def _apply_mirror(rows, snap):
    """One mirror sync: rows are (pid, ext, ts); snap maps pid -> (ext, ts)."""
    out, events = [], Counter()
    for pid, ext, ts in rows:
        if pid is None or pid not in snap:
            events["delete"] += 1
            continue
        se, st = snap[pid]
        changed = ((ext is not None and se is not None and ext != se)
                   or (ts is not None and st is not None and ts != st))
        events["update" if changed else "unchanged"] += 1
        out.append((pid, se, st) if changed else (pid, ext, ts))
    held = {pid for pid, _, _ in rows if pid is not None}
    for pid, (se, st) in sorted(snap.items()):
        if pid not in held:
            events["insert"] += 1
            out.append((pid, se, st))
    return out, events


def _random_cases(seed=7, roots=300, sticky=False):
    """Random roots; with ``sticky`` products mostly keep their file and stay present."""
    rnd = random.Random(seed)
    catalog, snaps, steps = [], [], []
    for r in range(roots):
        root = f"/r{r:04d}"
        for _ in range(rnd.randint(0, 6)):
            pid = rnd.choice([None, 1, 2, 3, 4, 5])
            row = (root, pid, rnd.choice(EXTS), rnd.choice(TIMES + [None]))
            catalog.append(row)
            if rnd.random() < 0.2:
                catalog.append(row)
        held = {}
        for seq in range(1, rnd.randint(0, 12 if sticky else 6) + 1):
            steps.append((root, seq))
            if sticky:
                for pid in range(1, 7):
                    if pid not in held or rnd.random() < 0.15:
                        held[pid] = (rnd.choice(EXTS), rnd.choice(TIMES))
                present = [p for p in range(1, 7) if rnd.random() < 0.85] or [1]
                for pid in present:
                    snaps.append((root, seq, pid, *held[pid]))
            else:
                for pid in rnd.sample([1, 2, 3, 4, 5, 6], rnd.randint(1, 5)):
                    snaps.append((root, seq, pid, rnd.choice(EXTS), rnd.choice(TIMES)))
    return catalog, snaps, steps


@pytest.mark.parametrize("sticky", [False, True])
def test_mirror_replay_equals_step_by_step(spark, sticky):
    catalog, snaps, steps = _random_cases(sticky=sticky)
    cat_df = spark.createDataFrame(catalog, "root string, product_id bigint, ext string, "
                                            "updated_at timestamp_ntz")
    snap_df = spark.createDataFrame(snaps, "root string, seq int, product_id bigint, ext string, "
                                           "updated_at timestamp_ntz")
    step_df = spark.createDataFrame(steps, "root string, seq int")
    r = mirror_replay(cat_df, step_df, snap_df)

    want_final, want_counts = Counter(), Counter()
    roots = sorted({c[0] for c in catalog} | {s[0] for s in steps})
    for root in roots:
        rows = [(p, e, t) for (rt, p, e, t) in catalog if rt == root]
        for seq in sorted({s for (rt, s) in steps if rt == root}):
            snap = {p: (e, t) for (rt, sq, p, e, t) in snaps if rt == root and sq == seq}
            rows, ev = _apply_mirror(rows, snap)
            for k, v in ev.items():
                want_counts[(root, seq, k)] += v
        for p, e, t in rows:
            want_final[(root, p, e, t)] += 1

    got_final = Counter(tuple(x) for x in r.final.collect())
    assert got_final == want_final
    got_counts = Counter()
    names = {"inserts": "insert", "updates": "update", "deletes": "delete",
             "unchanged": "unchanged"}
    for x in step_counts(r.events, step_df).collect():
        for col, action in names.items():
            if x[col]:
                got_counts[(x["root"], x["seq"], action)] += x[col]
    assert got_counts == want_counts


def test_both_results_of_a_replay_come_from_the_rows_stored(spark):
    catalog = spark.createDataFrame([("/a", 1, "jpg", T0), ("/a", 2, "jpg", T0)],
                                    "root string, product_id bigint, ext string, updated_at timestamp_ntz")
    steps = spark.createDataFrame([("/a", 1)], "root string, seq int")
    snaps = spark.createDataFrame([("/a", 1, 1, "png", T0), ("/a", 1, 3, "jpg", T0)],
                                  "root string, seq int, product_id bigint, ext string, "
                                  "updated_at timestamp_ntz")
    r = mirror_replay(catalog, steps, snaps, store=lambda rows: rows.where("product_id <> 3"))
    assert [tuple(x) for x in r.final.collect()] == [("/a", 1, "png", T0)]
    assert {(x["product_id"], x["action"]) for x in r.events.collect()} == {(1, "update"), (2, "delete")}


def test_touch_replay_equals_repeated_upserts(spark):
    rnd = random.Random(11)
    cat, batches = [], []
    for r in range(120):
        root = f"/t{r:03d}"
        for _ in range(rnd.randint(0, 5)):
            cat.append((root, rnd.choice(["1", "2", "x"]), rnd.choice([None, "jpg", "JPG"]),
                        T0 - timedelta(days=1)))
        for seq in range(1, rnd.randint(0, 4) + 1):
            run_ts = T0 + timedelta(hours=seq)
            for i in range(rnd.randint(0, 4)):
                stem, ext = rnd.choice(["1", "2", "x"]), rnd.choice([None, "jpg", "JPG"])
                name = stem + ("" if ext is None else "." + ext) + ("" if i % 2 else "")
                batches.append((root, seq, name if ext else stem + "." * (i % 2), stem, ext, run_ts))
    schema_cat = "root string, stem string, ext string, updated_at timestamp_ntz"
    schema_b = "root string, seq int, name string, stem string, ext string, run_ts timestamp_ntz"
    b_df = spark.createDataFrame(batches, schema_b).dropDuplicates(["root", "seq", "name"])
    got = Counter(tuple(x) for x in
                  touch_replay(spark.createDataFrame(cat, schema_cat), b_df).collect())

    current = spark.createDataFrame(cat, schema_cat)
    for seq in sorted({b[1] for b in batches}):
        current = touch_upsert(current, b_df.where(F.col("seq") == seq))
        current = spark.createDataFrame(current.collect(), schema_cat)
    want = Counter(tuple(x) for x in current.collect())
    assert got == want
