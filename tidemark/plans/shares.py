"""Jobs across all mirror shares: where each product's newest picture lies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import localtime, names
from tidemark.operators import markers as mk
from tidemark.plans import common
from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources.tables import Tables

PICTURE = ["root", "name", "ext", "updated_at"]


def latest_usable(t: Tables) -> DataFrame:
    """Per mirror root, the newest complete listing that didn't fail and has an accepted file."""
    ids = mk.of_mode(t.markers, t.roots, common.MIRROR)
    files = common.entries_of(t, ids).where("is_file")
    usable = files.groupBy("root", "snapshot_id").agg(
        F.bool_or(F.col("mtime").isNull()).alias("_failed"),
        F.bool_or(names.product_id(names.stem("name")).isNotNull()).alias("_accepted"))
    return usable.where("_accepted AND NOT _failed").groupBy("root").agg(
        F.max("snapshot_id").alias("snapshot_id"))


def current_pictures(t: Tables) -> DataFrame:
    """Each root's picture of each product: product_id, root, name, ext and updated_at."""
    chosen = common.materialize(latest_usable(t))
    return common.materialize(common.snapshot_of(common.chosen_files(t, chosen)).select(
        "product_id", *PICTURE))


def newest_of_all(pictures: DataFrame) -> DataFrame:
    """The newest picture per product over all roots; ties go to the smallest root, then name.

    An aggregate keeps one picture per product and task before the shuffle, because popular
    products are on every share.
    """
    age = localtime.micros_between("updated_at", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    first = F.min(F.struct(age.alias("age"), *PICTURE)).alias("_first")
    return pictures.groupBy("product_id").agg(first).select(
        "product_id", *(f"_first.{c}" for c in PICTURE))


def merged_share_catalog(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """One catalog over all mirror shares, keyed by product code alone, published as a version."""
    merged = newest_of_all(current_pictures(Tables(spark, base)))
    table = VersionedTable(spark, store or work_dir(spark, "merged_catalog"))
    table.publish({"catalog": merged}, {"source": "latest usable listings"})
    return table.read("catalog", merged.schema)


def share_refresh_plan(spark: SparkSession, base: str) -> DataFrame:
    """Pictures to copy between shares: where a root's is older than another root's.

    A share that doesn't hold the product is left alone.
    """
    pictures = current_pictures(Tables(spark, base))
    source = newest_of_all(pictures).select(
        "product_id", *(F.col(c).alias(f"source_{c}") for c in ("root", "name", "updated_at")))
    return (pictures.join(source, "product_id").where(F.col("updated_at") < F.col("source_updated_at"))
            .select("root", "product_id", "name", "updated_at", "source_root", "source_name",
                    "source_updated_at"))
