"""History reports equal plain-Python computations over the same applied listings."""

from collections import Counter, defaultdict

from tests.conftest import data_dir
from tidemark.plans import history
from tidemark.sources.tables import Tables


def _histories(spark, base):
    a = history.usable_mirror_listings(Tables(spark, base))
    runs = {(r["root"], r["seq"]): r["run_ts"] for r in a.steps.collect()}
    last = defaultdict(int)
    for root, seq in runs:
        last[root] = max(last[root], seq)
    held = defaultdict(dict)
    for r in a.snaps.collect():
        held[(r["root"], r["product_id"])][r["seq"]] = (r["ext"], r["updated_at"])
    return runs, last, held


def test_product_image_history(spark):
    base = data_dir("sf0.01")
    runs, last, held = _histories(spark, base)
    want = Counter()
    for (root, pid), by_seq in held.items():
        seqs = sorted(by_seq)
        i = 0
        while i < len(seqs):
            j = i
            while (j + 1 < len(seqs) and seqs[j + 1] == seqs[j] + 1
                   and by_seq[seqs[j + 1]] == by_seq[seqs[i]]):
                j += 1
            ext, ts = by_seq[seqs[i]]
            nxt = seqs[j] + 1
            want[(root, pid, ext, ts, runs[(root, seqs[i])],
                  runs[(root, nxt)] if nxt <= last[root] else None)] += 1
            i = j + 1
    got = Counter(tuple(r) for r in history.product_image_history(spark, base).collect())
    assert got == want


def test_flapping_products(spark):
    base = data_dir("sf0.01")
    _, _, held = _histories(spark, base)
    want = {}
    for (root, pid), by_seq in held.items():
        seqs = sorted(by_seq)
        returns = sum(1 for a, b in zip(seqs, seqs[1:]) if b > a + 1)
        if returns:
            want[(root, pid)] = returns
    got = {(r["root"], r["product_id"]): r["returns"]
           for r in history.flapping_products(spark, base).collect()}
    assert got == want


def test_daily_volume_sums_listing_counts(spark):
    base = data_dir("sf0.001")
    per = history.snapshot_change_counts(spark, base).toPandas()
    daily = history.daily_change_volume(spark, base).toPandas()
    for col in ("inserts", "updates", "deletes"):
        assert per[col].sum() == daily[col].sum()
