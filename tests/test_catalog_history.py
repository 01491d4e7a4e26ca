"""What the catalog showed when, against replaying the listings one at a time."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import plain_sync
from tests.conftest import data_dir
from tidemark.plans import history


def plain_history(base):
    """Rows after each applied listing, and the waits of new pictures per root."""
    listings, held = plain_sync.Listings(base), plain_sync.catalog(base)
    applied, states, waits = defaultdict(list), {}, defaultdict(list)
    for arrived, snapshot, root, run in listings.qualifying("mirror"):
        if files := listings.newest(snapshot):
            held[root], _ = plain_sync.mirror(held[root], files)
            if applied[root]:
                since = applied[root][-1][2]
                waits[root] += [(arrived - at).total_seconds() for _, at, _ in files.values()
                                if since < at <= run]
            applied[root].append((snapshot, arrived, run))
            states[snapshot] = list(held[root])
    rows = Counter()
    for root, steps in applied.items():
        for (snapshot, start, _), after in zip(steps, [*steps[1:], None]):
            rows.update((snapshot, root, *r, start, after and after[1]) for r in states[snapshot])
    return rows, waits


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_history_equals_step_by_step_replay(spark, dataset):
    base = data_dir(dataset)
    rows, waits = plain_history(base)
    assert Counter(map(tuple, history.catalog_as_of(spark, base).collect())) == rows
    assert {tuple(r) for r in history.new_image_delay(spark, base).collect()} == {
        (root, len(w), sorted(w)[math.ceil(len(w) * .5) - 1], sorted(w)[math.ceil(len(w) * .95) - 1], max(w))
        for root, w in waits.items() if w}
    root, at = next((r[1], r[6]) for r in rows if r[6])
    for moment in (at, at - timedelta(microseconds=1)):
        want = Counter((r[1:5]) for r in rows.elements()
                       if r[5] <= moment and (r[6] is None or moment < r[6]))
        got = Counter(map(tuple, history.catalog_at(spark, base, moment).collect()))
        assert got == want and any(r[0] == root for r in got)


def test_quantiles_are_values_of_the_group(spark):
    values = spark.createDataFrame([("a", float(v)) for v in [1, 2, 2, 3, 90, 91, 500]] + [("b", 7.0)],
                                   "g string, v double")
    got = history.exact_quantiles(values, "g", "v", 10.0, {"low": 0.5, "high": 0.95, "all": 1.0})
    assert {tuple(r) for r in got.collect()} == {("a", 3.0, 500.0, 500.0), ("b", 7.0, 7.0, 7.0)}
