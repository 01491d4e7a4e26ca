"""Newest record per key (arg-max with a deterministic tie-break)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(records: DataFrame, keys: Sequence[str], order: str = "updated_at",
                   tie_break: str = "name") -> DataFrame:
    """Keep, per ``keys``, the row with the greatest ``order``; ties go to the smallest ``tie_break``.

    NULL ``order`` ranks below every value, and ``tie_break`` compares by code
    point (binary collation), so input order never changes the answer.  Rows are dealt
    out by all ``keys``, whatever partitioning an earlier join left.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last(), F.col(tie_break).asc())
    return (records.repartition(*keys).withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))
