"""Apply a sequence of snapshots per root to a mirror catalog in one plan.

Applying listings one at a time (a loop of :func:`tidemark.operators.mirror.mirror_sync`)
costs one full join per listing.  This module computes the same result for a
whole ordered sequence per root at once, which is what a stream needs when
several markers arrive in one micro-batch and what history reports need when
they replay every listing.

How the fold becomes window functions
-------------------------------------
Each catalog row evolves on its own while its product stays in consecutive
applied listings, and dies at the first applied listing without it; a later
reappearance inserts one fresh row.  So the work splits into *chains*, one per
(root, product, lifetime): original catalog rows whose product is present in
listing 1, and one inserted row per later run of consecutive presence.

Along a chain the value ``v`` follows the NULL-tolerant rule
``v_i = s_i if differs(v_{i-1}, s_i) else v_{i-1}``.  Snapshot times are never
NULL (listings with a NULL-mtime file are skipped), which makes the fold
closed-form:

* an original row keeps its values until the first listing that differs from
  them (``min`` over the chain), after which it holds snapshot values;
* once it holds snapshot values, every change of the snapshot time is an
  update, and between time changes the extension is the last non-NULL one
  seen since that change, unless the first one was NULL, in which case nothing
  changes until the time does.

All of that is ``lag``, running ``sum`` and ``first``/``last ignorenulls`` over
windows partitioned by (root, product): one shuffle on those keys, with
groups as small as the number of listings of one root.  Exact duplicate
catalog rows behave identically, so they travel as one chain with a
multiplicity and are expanded at the end.

Work grows with changes, not with listings: consecutive listings in which a
product keeps the same extension and time are collapsed into one *version*
first (a listing identical to the previous one can only leave every row
unchanged), and the unchanged rows of the collapsed listings are counted with
a running sum of +/- deltas per root instead of one row per listing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.mirror import DELETE, INSERT, UNCHANGED, UPDATE, differs

CHAIN = ["root", "product_id", "c_orig", "c_ext", "c_ts", "c_start"]
EVENT_COLUMNS = ["root", "product_id", "seq", "span", "action", "old_ext", "old_updated_at",
                 "ext", "updated_at", "mult"]


@dataclass
class MirrorReplay:
    """Result of a replay.

    ``events``: ``root, product_id, seq, span, action, old_ext, old_updated_at,
    ext, updated_at, mult``.  An event applies ``action`` at listing ``seq``
    and stands for ``mult`` identical catalog rows; the same rows then stay
    unchanged for the next ``span - 1`` listings (deletes have ``span`` 1).
    ``final``: the catalog after the last listing, duplicates expanded.
    """

    events: DataFrame
    final: DataFrame


def expand(df: DataFrame, mult: str = "mult") -> DataFrame:
    """Repeat each row ``mult`` times and drop the column."""
    return (df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(mult).cast("int"))))
            .drop("_copy", mult))


def versions(snaps: DataFrame) -> DataFrame:
    """Collapse runs of consecutive listings with the same (ext, updated_at) per product.

    Returns ``root, product_id, seq, seq_last, ext, updated_at``: the value held
    from listing ``seq`` through ``seq_last`` without a gap.
    """
    w = Window.partitionBy("root", "product_id").orderBy("seq")
    s = snaps.select("root", "product_id", "seq", "ext", "updated_at").withColumns({
        "_pseq": F.lag("seq").over(w), "_pext": F.lag("ext").over(w),
        "_pts": F.lag("updated_at").over(w)})
    starts = (F.col("_pseq").isNull() | (F.col("_pseq") != F.col("seq") - 1)
              | ~F.col("_pext").eqNullSafe(F.col("ext"))
              | ~F.col("_pts").eqNullSafe(F.col("updated_at")))
    s = s.withColumn("_v", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # ext and updated_at are constant within a version: as grouping keys they keep
    # the aggregate hash-based (first() of a string would force a sort-based one).
    return s.groupBy("root", "product_id", "_v", "ext", "updated_at").agg(
        F.min("seq").alias("seq"), F.max("seq").alias("seq_last")).drop("_v")


def mirror_replay(catalog: DataFrame, steps: DataFrame, snaps: DataFrame,
                  store: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> MirrorReplay:
    """Replay applied listings over ``catalog``.

    ``steps``: ``(root, seq)`` with ``seq`` = 1..M per root, the applied listings
    in order.  ``snaps``: ``(root, seq, product_id, ext, updated_at)``, one row
    per product per applied listing, ``updated_at`` never NULL.  Roots without
    steps keep their rows.  A caller that reads both results passes as ``store`` a function that
    keeps the rows they are made from, or the replay would run once for each.
    """
    m = steps.groupBy("root").agg(F.max("seq").alias("_M"))
    orig = (catalog.groupBy("root", "product_id", "ext", "updated_at")
            .agg(F.count(F.lit(1)).alias("mult"))
            .join(m, "root", "left"))
    untouched = orig.where(F.col("_M").isNull()).select(
        "root", "product_id", "ext", "updated_at", "mult")
    touched = orig.where(F.col("_M").isNotNull())

    by_product = Window.partitionBy("root", "product_id").orderBy("seq")
    pres = versions(snaps).select("root", "product_id", "seq", "seq_last",
                                  F.col("ext").alias("s_ext"), F.col("updated_at").alias("s_ts"))
    gap = F.coalesce(F.col("seq") != F.lag("seq_last").over(by_product) + 1, F.lit(True))
    pres = pres.withColumn("_seg", F.sum(gap.cast("int")).over(
        by_product.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    segment = Window.partitionBy("root", "product_id", "_seg")
    pres = (pres.withColumn("seg_start", F.min("seq").over(segment))
            .withColumn("seg_end", F.max("seq_last").over(segment)).drop("_seg"))

    # One full outer join splits the work into chains: an original row matched
    # with the versions of its product's first segment (present in listing 1)
    # is an original chain; other versions start inserted chains; original rows
    # with no match (absent from listing 1, NULL keys included) are deleted at
    # listing 1.  All three kinds then flow through the same window pass.
    o = touched.select(F.col("root").alias("o_root"), F.col("product_id").alias("o_pid"),
                       F.col("ext").alias("c_ext"), F.col("updated_at").alias("c_ts"),
                       F.col("mult").alias("o_mult"))
    match = ((F.col("root") == F.col("o_root")) & (F.col("product_id") == F.col("o_pid"))
             & (F.col("seg_start") == 1))
    # Rows without a product code match nothing; in the join they would all meet in one task.
    j = pres.join(o.where("o_pid IS NOT NULL"), match, "full_outer").unionByName(
        o.where("o_pid IS NULL"), allowMissingColumns=True)
    is_orig = F.col("o_root").isNotNull()
    chain_steps = j.select(
        F.coalesce(F.col("root"), F.col("o_root")).alias("root"),
        F.when(F.col("root").isNotNull(), F.col("product_id")).otherwise(F.col("o_pid"))
        .alias("product_id"),
        "seq", "seq_last", "s_ext", "s_ts", "seg_end",
        is_orig.alias("c_orig"), "c_ext", "c_ts",
        F.when(is_orig, F.lit(0)).otherwise(F.col("seg_start")).alias("c_start"),
        F.coalesce(F.col("o_mult"), F.lit(1).cast("bigint")).alias("mult"),
        F.col("root").isNull().alias("_only_orig"),
    ).join(m, "root", "inner").repartition("root", "product_id", "c_ext", "c_ts")

    w_all = Window.partitionBy(*CHAIN)
    w = Window.partitionBy(*CHAIN).orderBy("seq")
    w_run_total = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cond = differs(F.col("c_ext"), F.col("s_ext")) | differs(F.col("c_ts"), F.col("s_ts"))
    first_reset = F.when(F.col("c_orig"), F.min(F.when(cond, F.col("seq"))).over(w_all)) \
        .otherwise(F.col("c_start"))
    x = chain_steps.withColumn("_F", first_reset)
    post = F.col("_F").isNotNull() & (F.col("seq") >= F.col("_F"))
    x = x.withColumn("_post", post)
    tb = (F.col("seq") == F.col("_F")) | differs(F.lag("s_ts").over(w), F.col("s_ts"))
    x = x.withColumn("_tb", F.col("_post") & tb)
    x = x.withColumn("_run", F.sum(F.col("_tb").cast("int")).over(w_run_total))
    w_run = Window.partitionBy(*CHAIN, "_run").orderBy("seq")
    w_run_upto = w_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumns({
        "_first_e": F.first("s_ext", ignorenulls=False).over(w_run_upto),
        "_last_e": F.last("s_ext", ignorenulls=True).over(w_run_upto),
    })
    x = x.withColumns({
        "v_ext": F.when(F.col("_post"), F.when(F.col("_first_e").isNotNull(), F.col("_last_e")))
        .otherwise(F.col("c_ext")),
        "v_ts": F.when(F.col("_post"), F.col("s_ts")).otherwise(F.col("c_ts")),
    })
    is_first = F.col("seq") == F.min("seq").over(w_all)
    x = x.withColumns({
        "old_ext": F.when(is_first, F.col("c_ext")).otherwise(F.lag("v_ext").over(w)),
        "old_updated_at": F.when(is_first, F.col("c_ts")).otherwise(F.lag("v_ts").over(w)),
    })
    within_run_update = (F.col("_first_e").isNotNull() & F.col("s_ext").isNotNull()
                         & (F.col("s_ext") != F.col("old_ext")))
    action = (F.when(~F.col("_post"), F.lit(UNCHANGED))
              .when(F.col("seq") == F.col("_F"),
                    F.when(F.col("c_orig"), F.lit(UPDATE)).otherwise(F.lit(INSERT)))
              .when(F.col("_tb") | within_run_update, F.lit(UPDATE))
              .otherwise(F.lit(UNCHANGED)))
    x = store(x.withColumn("action", action).select(
        "root", "product_id", "c_ext", "c_ts", "mult", "seq", "seq_last", "seg_end", "_M",
        "_only_orig", "action", "old_ext", "old_updated_at", "v_ext", "v_ts"))

    # Each step yields its event; a chain's last step before a gap also yields
    # the delete at the next listing.  One explode keeps this a single pass over
    # the window results instead of a second branch that would recompute them.
    step = F.struct(F.col("seq").alias("seq"),
                    (F.col("seq_last") - F.col("seq") + 1).cast("int").alias("span"),
                    F.col("action").alias("action"), F.col("old_ext").alias("old_ext"),
                    F.col("old_updated_at").alias("old_updated_at"),
                    F.col("v_ext").alias("ext"), F.col("v_ts").alias("updated_at"))
    delete = F.struct((F.col("seg_end") + 1).alias("seq"), F.lit(1).alias("span"),
                      F.lit(DELETE).alias("action"), F.col("v_ext").alias("old_ext"),
                      F.col("v_ts").alias("old_updated_at"), F.col("v_ext").alias("ext"),
                      F.col("v_ts").alias("updated_at"))
    is_last = F.col("seq_last") == F.col("seg_end")
    dies = is_last & (F.col("seg_end") < F.col("_M"))
    early = F.struct(F.lit(1).alias("seq"), F.lit(1).alias("span"),
                     F.lit(DELETE).alias("action"), F.col("c_ext").alias("old_ext"),
                     F.col("c_ts").alias("old_updated_at"), F.col("c_ext").alias("ext"),
                     F.col("c_ts").alias("updated_at"))
    emitted = (F.when(F.col("_only_orig"), F.array(early))
               .when(dies, F.array(step, delete)).otherwise(F.array(step)))
    events = (x.select("root", "product_id", "mult", F.explode(emitted).alias("_e"))
              .select("root", "product_id", "_e.*", "mult").select(*EVENT_COLUMNS))

    survivors = x.where(~F.col("_only_orig") & is_last & (F.col("seg_end") == F.col("_M"))).select(
        "root", "product_id", F.col("v_ext").alias("ext"), F.col("v_ts").alias("updated_at"),
        "mult")
    final = expand(survivors.unionByName(untouched))
    return MirrorReplay(events=events, final=final)


def step_counts(events: DataFrame, steps: DataFrame) -> DataFrame:
    """Catalog rows inserted, updated, deleted and left unchanged per applied listing.

    One row per ``steps`` row (root, seq).  Rows covered by an event's
    ``span`` count as unchanged at each later listing; each event contributes
    +mult at ``seq + 1`` and -mult at ``seq + span``, summed cumulatively per
    root, so no per-listing rows are materialised.  One explode and one
    aggregate read the events once.
    """
    zero = F.lit(0).cast("bigint")

    def count(action: str):
        return F.when(F.col("action") == action, F.col("mult")).otherwise(zero)

    carried = F.when(F.col("span") > 1, F.col("mult")).otherwise(zero)
    parts = F.array(
        F.struct(F.col("seq").alias("seq"), count(INSERT).alias("i"), count(UPDATE).alias("u"),
                 count(DELETE).alias("d"), count(UNCHANGED).alias("n"), zero.alias("c")),
        F.struct((F.col("seq") + 1).alias("seq"), zero.alias("i"), zero.alias("u"),
                 zero.alias("d"), zero.alias("n"), carried.alias("c")),
        F.struct((F.col("seq") + F.col("span")).alias("seq"), zero.alias("i"), zero.alias("u"),
                 zero.alias("d"), zero.alias("n"), (-carried).alias("c")))
    per = (events.select("root", F.explode(parts).alias("_p")).select("root", "_p.*")
           .groupBy("root", "seq")
           .agg(*[F.sum(k).alias(k) for k in ["i", "u", "d", "n", "c"]]))
    per_root = Window.partitionBy("root").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    j = (steps.select("root", "seq").join(per, ["root", "seq"], "left")
         .withColumn("_carried", F.sum(F.coalesce(F.col("c"), zero)).over(per_root)))
    return j.select(
        "root", "seq",
        F.coalesce(F.col("i"), zero).cast("bigint").alias("inserts"),
        F.coalesce(F.col("u"), zero).cast("bigint").alias("updates"),
        F.coalesce(F.col("d"), zero).cast("bigint").alias("deletes"),
        (F.coalesce(F.col("n"), zero) + F.col("_carried")).cast("bigint").alias("unchanged"))
