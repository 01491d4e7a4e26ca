"""Mirror reconciliation: make a catalog follow a snapshot.

The catalog (``target``) and the snapshot (``source``) share partition columns
(``root``), key columns (``product_id``) and value columns (``ext``,
``updated_at``).  ``scope`` lists the partitions that have a source listing;
target rows of other partitions are left alone.

Semantics, per in-scope partition:

* a target row whose key (NULL included) is not in the source is **deleted**;
* a target row whose key is in the source is **updated** to the source values
  when any value differs.  By default a NULL on either side is *not* a
  difference (SQL ``!=``); ``null_safe=True`` makes NULL differ from a value;
* duplicated target keys are judged row by row and all survive;
* a source key absent from the target is **inserted**.

Everything is one full outer join on (partition, key), which Spark plans as a
sort-merge join that shuffles each side once on those columns.  Missing sides
are detected with marker columns rather than ``key IS NULL``, because a
NULL-key target row must be deleted, never matched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE, UNCHANGED = "insert", "update", "delete", "unchanged"

PARTITION = ("root",)
KEYS = ("product_id",)
VALUES = ("ext", "updated_at")


def differs(old: Column, new: Column, null_safe: bool = False) -> Column:
    """Value difference; three-valued ``!=`` (NULL is no difference) unless ``null_safe``."""
    if null_safe:
        return ~old.eqNullSafe(new)
    return F.coalesce(old != new, F.lit(False))


def any_differs(olds: Sequence[Column], news: Sequence[Column], null_safe: bool = False) -> Column:
    cond = F.lit(False)
    for o, n in zip(olds, news):
        cond = cond | differs(o, n, null_safe)
    return cond


def _joined(target: DataFrame, source: DataFrame, partition: Sequence[str], keys: Sequence[str],
            values: Sequence[str], scope: DataFrame | None) -> DataFrame:
    on = [*partition, *keys]
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in [*on, *values]], F.lit(True).alias("_t"))
    if scope is not None:
        sc = scope.select(*partition).distinct().withColumn("_in_scope", F.lit(True))
        t = t.join(sc.select(*[F.col(c).alias(f"_t_{c}") for c in partition], "_in_scope"),
                   [f"_t_{c}" for c in partition], "left")
    else:
        t = t.withColumn("_in_scope", F.lit(True))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in [*on, *values]], F.lit(True).alias("_s"))
    cond = None
    for c in on:
        e = F.col(f"_t_{c}") == F.col(f"_s_{c}")
        cond = e if cond is None else cond & e
    # Target rows with a NULL key match nothing; in the join they would all meet in one task.
    whole = F.lit(True)
    for c in keys:
        whole = whole & F.col(f"_t_{c}").isNotNull()
    return t.where(whole).join(s, cond, "full_outer").unionByName(t.where(~whole),
                                                                  allowMissingColumns=True)


def change_plan(target: DataFrame, source: DataFrame, partition: Sequence[str] = PARTITION,
                keys: Sequence[str] = KEYS, values: Sequence[str] = VALUES,
                scope: DataFrame | None = None, null_safe: bool = False,
                keep_untouched: bool = False) -> DataFrame:
    """Tag each target row and new source key with ``action``.

    Output columns: partition, keys, values (after the action; deletes keep the
    old values), ``old_<value>`` for the target values, and ``action``.  Rows of
    out-of-scope partitions are dropped unless ``keep_untouched``, in which case
    they appear with action ``unchanged``.  Without ``scope`` every partition of
    the source is in scope (and so is every target partition).
    """
    j = _joined(target, source, partition, keys, values, scope)
    has_t = F.col("_t").isNotNull()
    has_s = F.col("_s").isNotNull()
    in_scope = F.coalesce(F.col("_in_scope"), F.lit(False))
    changed = any_differs([F.col(f"_t_{v}") for v in values], [F.col(f"_s_{v}") for v in values],
                          null_safe)
    action = (F.when(~has_t, F.lit(INSERT))
              .when(~in_scope, F.lit(None))
              .when(~has_s, F.lit(DELETE))
              .when(changed, F.lit(UPDATE))
              .otherwise(F.lit(UNCHANGED)))
    j = j.withColumn("action", action)
    if not keep_untouched:
        j = j.where(F.col("action").isNotNull())
    take_source = F.col("action").isin(INSERT, UPDATE)
    cols = [F.coalesce(F.col(f"_t_{c}"), F.col(f"_s_{c}")).alias(c) for c in partition]
    cols += [F.when(has_t, F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in keys]
    cols += [F.when(take_source, F.col(f"_s_{v}")).otherwise(F.col(f"_t_{v}")).alias(v)
             for v in values]
    cols += [F.col(f"_t_{v}").alias(f"old_{v}") for v in values]
    cols += [F.coalesce(F.col("action"), F.lit(UNCHANGED)).alias("action")]
    return j.select(*cols)


def mirror_sync(target: DataFrame, source: DataFrame, partition: Sequence[str] = PARTITION,
                keys: Sequence[str] = KEYS, values: Sequence[str] = VALUES,
                scope: DataFrame | None = None, null_safe: bool = False) -> DataFrame:
    """The new catalog: update, insert and delete applied as one unit (pure; no guard)."""
    plan = change_plan(target, source, partition, keys, values, scope, null_safe,
                       keep_untouched=True)
    return plan.where(F.col("action") != DELETE).select(*partition, *keys, *values)


def changed_rows(target: DataFrame, source: DataFrame, partition: Sequence[str] = PARTITION,
                 keys: Sequence[str] = KEYS, values: Sequence[str] = VALUES,
                 null_safe: bool = False) -> DataFrame:
    """Matched target rows whose values differ: partition, keys, ``old_*`` and ``new_*``."""
    t = target.where(F.col(keys[0]).isNotNull()) if len(keys) == 1 else target
    s = source.select(*partition, *keys, *[F.col(v).alias(f"new_{v}") for v in values])
    j = t.select(*partition, *keys, *[F.col(v).alias(f"old_{v}") for v in values]).join(
        s, [*partition, *keys], "inner")
    cond = any_differs([F.col(f"old_{v}") for v in values], [F.col(f"new_{v}") for v in values],
                       null_safe)
    return j.where(cond)


def new_rows(target: DataFrame, source: DataFrame, partition: Sequence[str] = PARTITION,
             keys: Sequence[str] = KEYS) -> DataFrame:
    """Source rows whose key the target partition does not hold (NULL keys match nothing)."""
    return source.join(target.select(*partition, *keys), [*partition, *keys], "left_anti")


def merge_upsert(target: DataFrame, source: DataFrame, partition: Sequence[str] = PARTITION,
                 keys: Sequence[str] = KEYS, values: Sequence[str] = VALUES,
                 null_safe: bool = False) -> DataFrame:
    """Update changed target rows and insert new keys; nothing is deleted."""
    plan = change_plan(target, source, partition, keys, values, scope=None,
                       null_safe=null_safe, keep_untouched=True)
    return plan.select(*partition, *keys, *values)


def delete_missing(target: DataFrame, source: DataFrame, scope: DataFrame,
                   partition: Sequence[str] = PARTITION, keys: Sequence[str] = KEYS,
                   removed: bool = False) -> DataFrame:
    """Target rows that survive (or, with ``removed=True``, the rows removed).

    A row of an in-scope partition survives only when its key is non-NULL and in
    the source; rows of partitions outside ``scope`` always survive.
    """
    sc = scope.select(*partition).distinct()
    in_scope = target.join(sc, list(partition), "left_semi")
    out_scope = target.join(sc, list(partition), "left_anti")
    src_keys = source.select(*partition, *keys).distinct()
    if removed:
        return in_scope.join(src_keys, [*partition, *keys], "left_anti")
    return out_scope.unionByName(in_scope.join(src_keys, [*partition, *keys], "left_semi"))


def guard_non_empty(current: DataFrame, proposed: DataFrame, source: DataFrame) -> DataFrame:
    """``proposed`` when ``source`` has rows, else ``current`` (an empty source changes nothing).

    ``source`` should be materialised (written or checkpointed) so the check and
    the job see the same rows; the check itself reads at most one row.
    """
    return current if source.isEmpty() else proposed
