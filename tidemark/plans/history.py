"""History jobs: what the mirror stream did, listing by listing, and product timelines.

The stream applies, per mirror root, every *qualifying* marker (see
:mod:`tidemark.operators.markers`) whose listing is neither failed nor empty.
:func:`mirror_applied` turns the markers into that ordered sequence and
:func:`tidemark.operators.replay.mirror_replay` replays it over the catalog in
one plan, so these reports equal what the stream published without running it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import localtime
from tidemark.operators import markers as mk
from tidemark.operators.mirror import DELETE, UPDATE
from tidemark.operators.replay import MirrorReplay, expand, mirror_replay, step_counts
from tidemark.operators import listing
from tidemark.plans import common
from tidemark.sources.tables import Tables


@dataclass
class Applied:
    """Applied listings in order: ``steps`` (their markers with ``seq``) and their
    snapshots ``snaps`` (root, seq, snapshot_id, product_id, ext, updated_at)."""

    steps: DataFrame
    snaps: DataFrame


def applied_listings(t: Tables, markers: DataFrame, entries: DataFrame | None = None) -> Applied:
    """Number the usable listings of ``markers`` per root (already qualified and ordered).

    A listing is used unless it is failed or holds no accepted file.  ``seq``
    follows snapshot_id, which is the arrival order of qualifying markers.
    """
    ents = common.entries_of(t, markers) if entries is None else entries
    snap = common.materialize(common.snapshot_of(ents).join(
        listing.failed_snapshots(ents), "snapshot_id", "left_anti"))
    used = markers.join(snap.select("snapshot_id").distinct(), "snapshot_id", "left_semi")
    steps = common.materialize(used.withColumn(
        "seq", F.row_number().over(Window.partitionBy("root").orderBy("snapshot_id"))))
    snaps = snap.join(steps.select("snapshot_id", "seq"), "snapshot_id").select(
        "root", "seq", "snapshot_id", "product_id", "ext", "updated_at")
    return Applied(steps=steps, snaps=snaps)


def mirror_applied(t: Tables, in_window_only: bool = False) -> Applied:
    """What the mirror stream applies: qualifying markers of mirror roots, usable listings."""
    m = mk.of_mode(t.markers, t.roots, common.MIRROR)
    if in_window_only:
        m = m.where(localtime.in_window(localtime.to_local("run_ts")))
    q = mk.qualify(m).where(F.col("qualifies"))
    return applied_listings(t, q.select("snapshot_id", "root", "run_ts", "arrived_at"))


def mirror_stream_replay(t: Tables, in_window_only: bool = False) -> tuple[Applied, MirrorReplay]:
    a = mirror_applied(t, in_window_only)
    return a, mirror_replay(t.image_catalog, a.steps, a.snaps)


def mirror_stream_result(spark: SparkSession, base: str) -> DataFrame:
    """Final catalog the mirror stream publishes, computed as one batch replay."""
    return mirror_stream_replay(Tables(spark, base))[1].final


def snapshot_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Inserts, updates, deletes and unchanged rows for each listing the mirror stream applied."""
    a, r = mirror_stream_replay(Tables(spark, base))
    c = a.steps.join(step_counts(r.events, a.steps), ["root", "seq"], "left")
    return c.select("snapshot_id", "root",
                    *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k)
                      for k in ["inserts", "updates", "deletes", "unchanged"]])


def daily_change_volume(spark: SparkSession, base: str) -> DataFrame:
    """Mirror stream inserts, updates and deletes per São Paulo local day of the run."""
    a, r = mirror_stream_replay(Tables(spark, base))
    c = a.steps.join(step_counts(r.events, a.steps), ["root", "seq"], "left").withColumn(
        "local_date", F.to_date(localtime.to_local("run_ts")))
    return c.groupBy("local_date").agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k)
          for k in ["inserts", "updates", "deletes"]])


def timestamp_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Mirror stream updates that moved a product's catalog time backwards."""
    a, r = mirror_stream_replay(Tables(spark, base))
    back = r.events.where((F.col("action") == UPDATE) & F.col("old_updated_at").isNotNull()
                          & (F.col("updated_at") < F.col("old_updated_at")))
    out = back.join(a.steps.select("root", "seq", "snapshot_id"), ["root", "seq"])
    return expand(out.select("snapshot_id", "root", "product_id", "old_updated_at",
                             F.col("updated_at").alias("new_updated_at"), "mult"))


def usable_mirror_listings(t: Tables) -> Applied:
    """Every marked mirror listing that is neither failed nor empty, numbered by snapshot_id."""
    m = mk.distinct_markers(mk.of_mode(t.markers, t.roots, common.MIRROR))
    return applied_listings(t, m.select("snapshot_id", "root", "run_ts").distinct())


def product_image_history(spark: SparkSession, base: str) -> DataFrame:
    """Periods during which a product's newest file kept the same extension and time."""
    a = usable_mirror_listings(Tables(spark, base))
    w = Window.partitionBy("root", "product_id").orderBy("seq")
    s = a.snaps.withColumns({
        "_prev_seq": F.lag("seq").over(w),
        "_prev_ext": F.lag("ext").over(w),
        "_prev_ts": F.lag("updated_at").over(w),
    })
    starts = (F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq") - 1)
              | ~F.col("_prev_ext").eqNullSafe(F.col("ext"))
              | ~F.col("_prev_ts").eqNullSafe(F.col("updated_at")))
    s = s.withColumn("_version", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    v = s.groupBy("root", "product_id", "_version", "ext", "updated_at").agg(
        F.min("seq").alias("_first"), F.max("seq").alias("_last"))
    runs = a.steps.select("root", "seq", "run_ts")
    v = (v.join(runs.select("root", F.col("seq").alias("_first"),
                            F.col("run_ts").alias("valid_from")), ["root", "_first"])
         .join(runs.select("root", (F.col("seq") - 1).alias("_last"),
                           F.col("run_ts").alias("valid_to")), ["root", "_last"], "left"))
    return v.select("root", "product_id", "ext", "updated_at", "valid_from", "valid_to")


def flapping_products(spark: SparkSession, base: str) -> DataFrame:
    """Mirror products whose image disappears and later comes back, and how often."""
    a = usable_mirror_listings(Tables(spark, base))
    w = Window.partitionBy("root", "product_id").orderBy("seq")
    s = a.snaps.select("root", "product_id", "seq").withColumn("_prev", F.lag("seq").over(w))
    back = s.where(F.col("_prev").isNotNull() & (F.col("seq") > F.col("_prev") + 1))
    return back.groupBy("root", "product_id").agg(F.count(F.lit(1)).alias("returns"))


def catalog_periods(r: MirrorReplay) -> DataFrame:
    """Catalog rows and how long they stood: from listing ``seq`` through ``seq_last``.

    ``mult`` counts equal rows.  Rows of roots without an applied listing aren't included.
    """
    return r.events.where(F.col("action") != DELETE).select(
        "root", "product_id", "ext", "updated_at", "mult", "seq",
        (F.col("seq") + F.col("span") - 1).alias("seq_last"))


def validity(a: Applied) -> DataFrame:
    """From when until when the catalog followed each applied listing; open for the last one."""
    w = Window.partitionBy("root").orderBy("seq")
    return a.steps.select("root", "seq", "snapshot_id", F.col("arrived_at").alias("valid_from"),
                          F.lead("arrived_at").over(w).alias("valid_to"))


def catalog_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Every catalog row after every applied listing, with the time for which it stood."""
    a, r = mirror_stream_replay(Tables(spark, base))
    rows = catalog_periods(r).withColumn("seq", F.explode(F.sequence("seq", "seq_last")))
    return expand(rows.join(validity(a), ["root", "seq"]).select(
        "snapshot_id", "root", "product_id", "ext", "updated_at", "valid_from", "valid_to", "mult"))


def catalog_at(spark: SparkSession, base: str, at: datetime) -> DataFrame:
    """The mirror catalog as it stood at a UTC time, for roots with an applied listing by then."""
    a, r = mirror_stream_replay(Tables(spark, base))
    then = F.lit(at).cast("timestamp_ntz")
    held = validity(a).where((F.col("valid_from") <= then)
                             & (F.col("valid_to").isNull() | (F.col("valid_to") > then)))
    rows = catalog_periods(r).join(held.select("root", F.col("seq").alias("_now")), "root")
    return expand(rows.where(F.col("_now").between(F.col("seq"), F.col("seq_last"))).select(
        "root", "product_id", "ext", "updated_at", "mult"))


def exact_quantiles(values: DataFrame, group: str, value: str, width: float,
                    shares: dict[str, float]) -> DataFrame:
    """Per group, the smallest value that a share of the group's values doesn't exceed.

    Values are counted in ranges of ``width`` first.  Only the range that holds a quantile is
    ranked, so a large group never meets in one task.
    """
    ranged = values.select(group, F.col(value).alias("_value"),
                           F.floor(F.col(value) / width).alias("_range"))
    upto = Window.partitionBy(group).orderBy("_range")
    counts = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n")).withColumns({
        "_upto": F.sum("_n").over(upto), "_all": F.sum("_n").over(Window.partitionBy(group))})
    wanted = F.explode(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)))
    ranks = (counts.select("*", wanted.alias("_name", "_share"))
             .withColumn("_rank", F.ceil(F.col("_share").cast("decimal(10,6)") * F.col("_all")))
             .where((F.col("_rank") <= F.col("_upto")) & (F.col("_rank") > F.col("_upto") - F.col("_n")))
             .select(group, "_range", "_name", (F.col("_rank") - F.col("_upto") + F.col("_n"))
                     .alias("_rank")))
    within = Window.partitionBy(group, "_range").orderBy("_value")
    found = ranged.withColumn("_rank", F.row_number().over(within)).join(
        ranks, [group, "_range", "_rank"])
    return found.groupBy(group).agg(*(F.max(F.when(F.col("_name") == n, F.col("_value"))).alias(n)
                                      for n in shares))


def new_image_delay(spark: SparkSession, base: str) -> DataFrame:
    """Per mirror root, how long new pictures waited until the catalog could show them.

    A picture is new when it was written after the previous applied listing ran.  It waits
    until the marker of the listing that holds it arrives.
    """
    a = mirror_applied(Tables(spark, base))
    w = Window.partitionBy("root").orderBy("seq")
    runs = a.steps.select("root", "seq", "run_ts", "arrived_at", F.lag("run_ts").over(w).alias("_since"))
    new = a.snaps.join(runs, ["root", "seq"]).where(
        (F.col("updated_at") > F.col("_since")) & (F.col("updated_at") <= F.col("run_ts")))
    waits = common.materialize(new.select(
        "root", localtime.seconds_between("updated_at", "arrived_at").alias("wait")))
    total = waits.groupBy("root").agg(F.count(F.lit(1)).alias("images"), F.max("wait").alias("max_seconds"))
    quantiles = exact_quantiles(waits, "root", "wait", 3600.0, {"median_seconds": 0.5, "p95_seconds": 0.95})
    return total.join(quantiles, "root").select("root", "images", "median_seconds", "p95_seconds",
                                                "max_seconds")
