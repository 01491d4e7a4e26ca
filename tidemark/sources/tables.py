"""Declared-schema readers for the listing tables and the catalogs.

``Tables(spark, base)`` reads ``<base>/<name>.parquet`` lazily.  Each read
declares its schema, so a missing or retyped column fails at once instead of
silently changing meaning.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_catalog(spark: SparkSession, location: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """The mirror catalog exactly as stored: duplicates, NULLs and microseconds kept.

    ``location`` is a Parquet path, or a table name when ``fmt == "jdbc"``
    (``options`` then carries ``url`` and, for large tables, the partitioning
    options ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``).
    """
    if fmt == "jdbc":
        opts = dict(options or {})
        return (spark.read.format("jdbc").options(**opts).option("dbtable", location).load()
                .selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                              for f in schemas.IMAGE_CATALOG]))
    return spark.read.schema(schemas.IMAGE_CATALOG).parquet(location)


class Tables:
    """Lazy declared-schema access to the five listing tables under one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    @cached_property
    def roots(self) -> DataFrame:
        return read_table(self.spark, self.base, "share_roots")

    @cached_property
    def markers(self) -> DataFrame:
        return read_table(self.spark, self.base, "snapshot_markers")

    @cached_property
    def entries(self) -> DataFrame:
        return read_table(self.spark, self.base, "dir_entries")

    @cached_property
    def image_catalog(self) -> DataFrame:
        return read_table(self.spark, self.base, "image_catalog")

    @cached_property
    def touch_catalog(self) -> DataFrame:
        return read_table(self.spark, self.base, "touch_catalog")
