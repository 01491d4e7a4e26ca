"""Jobs over complete listings: name rules, per-listing counts and listing hygiene.

Each function takes ``(spark, base)``, where ``base`` is the folder holding the
listing tables, and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import localtime, names
from tidemark.operators import dedup, listing
from tidemark.operators import markers as mk
from tidemark.plans import common
from tidemark.sources.tables import Tables


def _files(t: Tables) -> DataFrame:
    """Distinct regular files of complete listings, with stem and ext."""
    return listing.split_names(listing.regular_files(common.complete(t, columns=listing.FILE_COLUMNS)))


def regular_files(spark: SparkSession, base: str) -> DataFrame:
    """Regular files and links to files of every complete listing."""
    t = Tables(spark, base)
    files = listing.regular_files(common.complete(t, columns=listing.FILE_COLUMNS))
    return files.select("snapshot_id", "root", "name", "mtime")


def split_names(spark: SparkSession, base: str) -> DataFrame:
    """Stem and extension of each regular file, case kept, as touch sync reads them."""
    return _files(Tables(spark, base)).select("snapshot_id", "root", "name", "stem", "ext")


def numeric_files(spark: SparkSession, base: str) -> DataFrame:
    """Regular files whose untrimmed stem is a decimal number within BIGINT."""
    return listing.numeric_files(_files(Tables(spark, base))).select("snapshot_id", "root", "name")


def typed_records(spark: SparkSession, base: str) -> DataFrame:
    """Accepted files as product code, lower-case extension and modification time."""
    return listing.typed_records(_files(Tables(spark, base))).select(
        "snapshot_id", "root", "name", "product_id", "ext", "updated_at")


def rejected_files(spark: SparkSession, base: str) -> DataFrame:
    """Regular files the numeric-name test rejects, with the reason."""
    return listing.rejected_files(_files(Tables(spark, base))).select(
        "snapshot_id", "root", "name", "reason")


def purge_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Regular files the clean-up would remove (stripped stem not all digits)."""
    return listing.purge_candidates(_files(Tables(spark, base))).select("snapshot_id", "root", "name")


def latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Newest accepted file per product in every complete listing."""
    t = Tables(spark, base)
    recs = common.records_of(common.complete(t, distinct=False))
    return dedup.latest_per_key(
        recs.select("snapshot_id", "root", "product_id", "name", "ext", "updated_at"),
        ["snapshot_id", "product_id"])


def multi_file_products(spark: SparkSession, base: str) -> DataFrame:
    """Products with several accepted files in one listing, and the file that wins.

    One window over (snapshot_id, product_id) gives the file count, the distinct
    extensions and the winner in a single shuffle.
    """
    t = Tables(spark, base)
    recs = listing.typed_records(_files(t))
    group = Window.partitionBy("snapshot_id", "product_id")
    ranked = group.orderBy(F.col("updated_at").desc_nulls_last(), F.col("name").asc())
    out = recs.select("snapshot_id", "root", "product_id", "name", "ext", "updated_at").withColumns({
        "files": F.count(F.lit(1)).over(group),
        "extensions": F.size(F.collect_set("ext").over(group)).cast("bigint"),
        "_rank": F.row_number().over(ranked),
    })
    return out.where((F.col("files") >= 2) & (F.col("_rank") == 1)).select(
        "snapshot_id", "root", "product_id", "files", "extensions",
        F.col("name").alias("chosen_name"))


def leading_zero_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Accepted names whose stem is not the plain decimal form of the code (007, ١٢, ０7)."""
    t = Tables(spark, base)
    entries = t.entries.where(names.may_be_alias("name")).select(*listing.FILE_COLUMNS)
    files = listing.regular_files(listing.complete_entries(entries, t.markers))
    recs = listing.typed_records(listing.split_names(files))
    return recs.where(F.col("stem") != F.col("product_id").cast("string")).select(
        "snapshot_id", "root", "name", "product_id")


def unicode_digit_names(spark: SparkSession, base: str) -> DataFrame:
    """Accepted names written with non-ASCII decimal digits, and their product code."""
    recs = listing.typed_records(_files(Tables(spark, base)))
    return recs.where(names.has_non_ascii_digit("stem")).select(
        "snapshot_id", "root", "name", "product_id")


def reject_reason_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected regular files per complete listing and reason."""
    rej = listing.rejected_files(_files(Tables(spark, base)))
    return rej.groupBy("snapshot_id", "root", "reason").agg(F.count(F.lit(1)).alias("files"))


def _listing_counts(entries: DataFrame, tasks: int) -> DataFrame:
    """Per snapshot_id: entries, regular, accepted and rejected files, distinct products.

    Entries are dealt out over ``tasks`` by product code, or by name if they have none.  Copies
    of an entry meet that way, and so do all files of a product: one shuffle serves both counts.
    """
    typed = entries.select("snapshot_id", "name", "is_file", F.when(
        F.col("is_file"), names.product_id(names.stem("name"))).alias("product_id"))
    one = (typed.withColumn("_dealt", F.coalesce("product_id", F.xxhash64("name")))
           .repartition(tasks, "snapshot_id", "_dealt").distinct())
    per_product = one.groupBy("snapshot_id", "_dealt", "product_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if("is_file").alias("regular_files"))
    accepted = F.col("product_id").isNotNull()
    return per_product.groupBy("snapshot_id").agg(
        F.sum("entries").alias("entries"),
        F.sum("regular_files").alias("regular_files"),
        F.sum(F.when(accepted, F.col("entries")).otherwise(0)).alias("accepted_files"),
        F.count_if(accepted).alias("products"),
    ).withColumn("rejected_files", F.col("regular_files") - F.col("accepted_files"))


COUNT_COLUMNS = ["entries", "regular_files", "accepted_files", "rejected_files", "products"]


def counts_for(markers: DataFrame, entries: DataFrame) -> DataFrame:
    """Run counts for the given marker rows (snapshot_id, root); zeros when no entries."""
    ids = markers.select("snapshot_id", "root").distinct()
    ents = listing.entries_for(entries, ids)
    c = _listing_counts(ents, listing.tasks_for(entries))
    out = ids.join(c, "snapshot_id", "left")
    return out.select("snapshot_id", "root",
                      *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in COUNT_COLUMNS])


def run_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per complete listing: entries, regular, accepted, rejected files and products staged."""
    t = Tables(spark, base)
    return counts_for(t.markers, t.entries)


def future_mtime_files(spark: SparkSession, base: str) -> DataFrame:
    """Regular files modified after the run time of the listing that saw them."""
    t = Tables(spark, base)
    runs = mk.distinct_markers(t.markers).select("snapshot_id", "run_ts").distinct()
    files = (listing.regular_files(common.complete(t, columns=listing.FILE_COLUMNS))
             .where(F.col("mtime").isNotNull())
             .join(runs, "snapshot_id"))
    ahead = files.where(F.col("mtime") > F.col("run_ts"))
    return ahead.select("snapshot_id", "root", "name", "mtime", "run_ts",
                        localtime.seconds_between("run_ts", "mtime").alias("ahead_seconds"))


def failed_listings(spark: SparkSession, base: str) -> DataFrame:
    """Complete listings in which a regular file vanished before its time was read."""
    t = Tables(spark, base)
    vanished = (t.entries.where(F.col("is_file") & F.col("mtime").isNull())
                .groupBy("snapshot_id").agg(F.count_distinct("name").alias("vanished_files")))
    runs = mk.distinct_markers(t.markers).select("snapshot_id", "root", "run_ts").distinct()
    return runs.join(vanished, "snapshot_id").select("snapshot_id", "root", "run_ts",
                                                     "vanished_files")


def orphan_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listings written but never completed (no marker); sync jobs must not apply them."""
    t = Tables(spark, base)
    orphan = t.entries.join(listing.marker_ids(t.markers), "snapshot_id", "left_anti")
    # A snapshot_id belongs to one root, so root is a grouping key, not an aggregate.
    return (listing.distinct_entries(orphan, ["snapshot_id", "root", "name"])
            .groupBy("snapshot_id", "root")
            .agg(F.count(F.lit(1)).alias("entries")))


def product_presence_span(spark: SparkSession, base: str) -> DataFrame:
    """First and last run holding each product per root, and how many listings held it."""
    t = Tables(spark, base)
    usable = mk.distinct_markers(t.markers).join(common.failed_ids(t), "snapshot_id", "left_anti")
    runs = usable.select("snapshot_id", "run_ts").distinct()
    recs = common.records_of(common.entries_of(t, runs))
    # One shuffle by product serves both the distinct and the totals.
    held = (recs.select("root", "product_id", "snapshot_id")
            .repartition(listing.tasks_for(t.entries), "root", "product_id").distinct().join(runs, "snapshot_id"))
    return held.groupBy("root", "product_id").agg(
        F.min("run_ts").alias("first_seen"), F.max("run_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("listings"))


def root_inventory_summary(spark: SparkSession, base: str) -> DataFrame:
    """Each root's listing history: listings, failed, empty, and its latest listing."""
    t = Tables(spark, base)
    ids = mk.distinct_markers(t.markers).select("snapshot_id", "root").distinct()
    ents = common.complete(t, columns=listing.FILE_COLUMNS)
    per = ents.groupBy("snapshot_id").agg(
        F.max(F.col("is_file") & F.col("mtime").isNull()).alias("_failed"))
    acc = listing.with_acceptance(listing.split_names(listing.regular_files(ents)))
    per_acc = acc.groupBy("snapshot_id").agg(
        F.count("product_id").alias("_accepted"),
        F.count_distinct("product_id").alias("_products"),
        F.count_if(F.col("reason").isNotNull()).alias("_rejected"))
    snap = (ids.join(per, "snapshot_id", "left").join(per_acc, "snapshot_id", "left")
            .withColumn("_latest", F.max("snapshot_id").over(Window.partitionBy("root"))))
    agg = snap.groupBy("root").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.coalesce(F.col("_failed"), F.lit(False))).alias("failed"),
        F.count_if(F.coalesce(F.col("_accepted"), F.lit(0)) == 0).alias("empty"),
        F.max("snapshot_id").alias("latest_snapshot_id"),
        F.max(F.when(F.col("snapshot_id") == F.col("_latest"), F.col("_products")))
        .alias("latest_products"),
        F.max(F.when(F.col("snapshot_id") == F.col("_latest"), F.col("_rejected")))
        .alias("latest_rejected"))
    out = t.roots.select("root", "sync_mode").join(agg, "root", "left")
    return out.select(
        "root", "sync_mode",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["listings", "failed", "empty"]],
        "latest_snapshot_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["latest_products", "latest_rejected"]])


def top_reject_roots(spark: SparkSession, base: str) -> DataFrame:
    """The ten roots with the most rejected files in their latest complete listing."""
    t = Tables(spark, base)
    latest = common.latest_markers(t)
    files = listing.distinct_entries(common.chosen_files(t, latest))
    rej = (listing.rejected_files(files).groupBy("root").agg(F.count(F.lit(1)).alias("rejected")))
    per_root = latest.select("root").join(rej, "root", "left").select(
        "root", F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"))
    # Top-k: each partition keeps its best ten before the single merge task.
    top = per_root.orderBy(F.col("rejected").desc(), F.col("root").asc()).limit(10)
    w = Window.orderBy(F.col("rejected").desc(), F.col("root").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def share_size_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per root and São Paulo local day: the day's last listing size and its change.

    The change is from the last earlier day that has a listing, so a day without any doesn't
    hide a loss.  A share that suddenly holds far fewer products than before is
    usually a partial copy or a wrong mount; a mirror sync would delete the
    missing products, so this report flags it before the catalog follows.
    """

    t = Tables(spark, base)
    runs = mk.distinct_markers(t.markers).select("snapshot_id", "run_ts").distinct()
    per = counts_for(t.markers, t.entries).join(runs, "snapshot_id").withColumn(
        "local_date", F.to_date(localtime.to_local("run_ts")))
    day = per.groupBy("root", "local_date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.max_by(F.struct("regular_files", "products"), "snapshot_id").alias("_last"))
    w = Window.partitionBy("root").orderBy("local_date")
    return day.select(
        "root", "local_date", "listings", F.col("_last.regular_files").alias("regular_files"),
        F.col("_last.products").alias("products"),
        (F.col("_last.products") - F.lag("_last.products").over(w)).alias("products_change"))
