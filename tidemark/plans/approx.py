"""Sketch-based reports: distinct products, file-age quantiles, top extensions.

The sketches keep a bounded state per group (HyperLogLog++ registers, a
Greenwald-Khanna summary) that is merged map-side, so their cost does not grow
with the number of rows of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import localtime
from tidemark.operators import listing
from tidemark.plans import common
from tidemark.sources.tables import Tables

# 0.5% relative standard error: 2^16 HLL++ registers (about 48 KB) per root.
DISTINCT_RSD = 0.005
# Greenwald-Khanna accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct product codes per root over every complete listing."""
    t = Tables(spark, base)
    recs = common.records_of(common.complete(t, distinct=False))
    return recs.groupBy("root").agg(
        F.approx_count_distinct("product_id", DISTINCT_RSD).cast("double")
        .alias("products_estimate"))


def approx_file_age_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th-percentile file age (seconds) in each root's latest listing."""
    t = Tables(spark, base)
    latest = common.latest_markers(t)
    files = listing.distinct_entries(common.chosen_files(t, latest))
    recs = common.records_of(files).where(F.col("updated_at").isNotNull())
    aged = recs.join(latest.select("snapshot_id", "run_ts"), "snapshot_id").withColumn(
        "age", localtime.seconds_between("updated_at", "run_ts"))
    q = F.percentile_approx("age", [0.5, 0.9], QUANTILE_ACCURACY)
    return aged.groupBy("root").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "root", "n", F.col("_q")[0].alias("p50_age"), F.col("_q")[1].alias("p90_age"))


def approx_top_extensions(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` most common lower-case extensions among accepted files, with counts.

    Counts per extension are exact (a partial aggregate per task, then one small
    merge); only the final top-``k`` is a limit, which is the report itself.
    """
    t = Tables(spark, base)
    recs = listing.typed_records(listing.regular_files(
        common.complete(t, columns=listing.FILE_COLUMNS)))
    counts = recs.groupBy("ext").agg(F.count(F.lit(1)).cast("double").alias("files_estimate"))
    return counts.orderBy(F.col("files_estimate").desc(), F.col("ext").asc_nulls_last()).limit(k)
