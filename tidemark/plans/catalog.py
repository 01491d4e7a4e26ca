"""Catalog jobs: read as stored, audit keys, publish a version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import work_dir
from tidemark.sinks.versioned import VersionedTable
from tidemark.sources import tables


def read_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The mirror catalog exactly as stored, with its declared schema."""
    return tables.read_catalog(spark, f"{base.rstrip('/')}/image_catalog.parquet")


def catalog_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per root: rows, NULL product codes, duplicated codes and exact repeated rows."""
    cat = tables.Tables(spark, base).image_catalog
    per_key = (cat.where(F.col("product_id").isNotNull())
               .groupBy("root", "product_id").agg(F.count(F.lit(1)).alias("_n")))
    dup_keys = (per_key.where(F.col("_n") > 1).groupBy("root")
                .agg(F.count(F.lit(1)).alias("duplicated_keys")))
    per_row = (cat.groupBy("root", "product_id", "ext", "updated_at")
               .agg(F.count(F.lit(1)).alias("_n")))
    repeats = per_row.groupBy("root").agg(
        F.sum(F.col("_n") - 1).alias("repeated_rows"), F.sum("_n").alias("rows"))
    nulls = cat.groupBy("root").agg(F.count_if(F.col("product_id").isNull()).alias("null_keys"))
    out = repeats.join(nulls, "root").join(dup_keys, "root", "left")
    return out.select("root", F.col("rows").cast("bigint"), F.col("null_keys").cast("bigint"),
                      F.coalesce(F.col("duplicated_keys"), F.lit(0)).cast("bigint")
                      .alias("duplicated_keys"),
                      F.col("repeated_rows").cast("bigint"))


def publish_catalog(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Publish the catalog as a new all-or-nothing version and return what readers now see."""
    vt = VersionedTable(spark, store or work_dir(spark, "image_catalog"))
    vt.publish({"catalog": read_catalog(spark, base)}, {"source": "image_catalog"})
    return vt.read("catalog")
