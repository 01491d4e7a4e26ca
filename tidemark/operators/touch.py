"""Touch sync: stamp "last seen" on catalog pairs present in a batch; insert new ones.

The touch catalog is keyed by partition (``root``) and the pair
(``stem``, ``ext``), both as written.  A batch is a listing's files split into
pairs.  Matching is byte-for-byte; by default a NULL extension matches nothing,
so a file without an extension is inserted again on every run (once per file
name).  ``null_safe=True`` lets NULL match NULL instead.  Rows are never removed.

``run_ts`` is a column of the batch (one value per partition), so a single
plan can process many roots, each stamped with its own listing time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION = ("root",)
PAIR = ("stem", "ext")


def _pair_cond(left: str, right: str, partition: Sequence[str], pair: Sequence[str],
               null_safe: bool) -> Column:
    cond = None
    for c in [*partition, *pair]:
        lc, rc = F.col(f"{left}.{c}"), F.col(f"{right}.{c}")
        e = lc.eqNullSafe(rc) if (null_safe and c in pair) else lc == rc
        cond = e if cond is None else cond & e
    return cond


def batch_pairs(batch: DataFrame, partition: Sequence[str] = PARTITION,
                pair: Sequence[str] = PAIR) -> DataFrame:
    """Distinct (partition, pair, run_ts) of a batch."""
    return batch.select(*partition, *pair, "run_ts").distinct()


def touch_matching(target: DataFrame, batch: DataFrame, partition: Sequence[str] = PARTITION,
                   pair: Sequence[str] = PAIR, null_safe: bool = False) -> DataFrame:
    """Every target row; rows whose pair is in the batch get ``updated_at = run_ts``."""
    pairs = batch_pairs(batch, partition, pair)
    if not null_safe:
        pairs = pairs.where(F.col(pair[-1]).isNotNull())
    t = target.alias("t")
    p = pairs.select(*partition, *pair, F.col("run_ts").alias("_run_ts")).alias("p")
    j = t.join(p, _pair_cond("t", "p", partition, pair, null_safe), "left")
    return j.select(*[F.col(f"t.{c}") for c in target.columns if c != "updated_at"],
                    F.coalesce(F.col("p._run_ts"), F.col("t.updated_at")).alias("updated_at")
                    ).select(*target.columns)


def insert_absent(target: DataFrame, batch: DataFrame, partition: Sequence[str] = PARTITION,
                  pair: Sequence[str] = PAIR, null_safe: bool = False,
                  name: str = "name") -> DataFrame:
    """Rows to insert: each unmatched pair once, stamped with its batch's run_ts.

    Without ``null_safe`` a NULL-extension pair never matches and is inserted
    once per file name; with it, NULL is an ordinary value inserted once.
    """
    cols = [*partition, *pair, "run_ts"]
    t = target.select(*partition, *pair).alias("t")
    if null_safe:
        pairs = batch.select(*cols).distinct().alias("b")
        new = pairs.join(t, _pair_cond("b", "t", partition, pair, True), "left_anti")
        return new.select(*partition, *pair, F.col("run_ts").alias("updated_at"))
    last = pair[-1]
    valued = batch.where(F.col(last).isNotNull()).select(*cols).distinct()
    new = valued.join(t, [*partition, *pair], "left_anti")
    nulls = (batch.where(F.col(last).isNull()).select(*cols, name)
             .dropDuplicates([*partition, name]).drop(name))
    return new.unionByName(nulls).select(*partition, *pair, F.col("run_ts").alias("updated_at"))


def touch_upsert(target: DataFrame, batch: DataFrame, partition: Sequence[str] = PARTITION,
                 pair: Sequence[str] = PAIR, null_safe: bool = False,
                 name: str = "name") -> DataFrame:
    """Touch sync for one batch per partition: stamped target rows plus inserted pairs."""
    touched = touch_matching(target, batch, partition, pair, null_safe)
    inserted = insert_absent(target, batch, partition, pair, null_safe, name)
    return touched.unionByName(inserted.select(*touched.columns))


def touch_replay(target: DataFrame, batches: DataFrame, partition: Sequence[str] = PARTITION,
                 pair: Sequence[str] = PAIR, name: str = "name") -> DataFrame:
    """Apply several batches per partition in order (column ``seq``) in one plan.

    Equivalent to calling :func:`touch_upsert` once per batch, in ``seq`` order:
    a pair's final stamp is the run_ts of the last batch holding it, a new pair
    is inserted once, and a NULL-extension file adds a row in every batch that
    holds it.  No per-batch loop is needed because a stamp never depends on the
    previous one.
    """
    last = pair[-1]
    valued = batches.where(F.col(last).isNotNull())
    last_seen = valued.groupBy(*partition, *pair).agg(
        F.max_by("run_ts", "seq").alias("_last_ts"))
    t = target.alias("t")
    ls = last_seen.alias("l")
    touched = t.join(ls, [*partition, *pair], "left").select(
        *[c for c in target.columns if c != "updated_at"],
        F.coalesce(F.col("l._last_ts"), F.col("t.updated_at")).alias("updated_at"),
    ).select(*target.columns)
    new = (last_seen.join(target.select(*partition, *pair), [*partition, *pair], "left_anti")
           .select(*partition, *pair, F.col("_last_ts").alias("updated_at")))
    nulls = (batches.where(F.col(last).isNull())
             .dropDuplicates([*partition, "seq", name])
             .select(*partition, *pair, F.col("run_ts").alias("updated_at")))
    return touched.unionByName(new).unionByName(nulls)
