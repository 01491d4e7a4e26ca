"""Readers of the corpus tables and the small helpers that several operators share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    """Table ``table`` of the corpus folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def vocabulary_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def slices(batch, rows: int):
    """An Arrow batch in pieces of ``rows`` rows, so that what is built from one stays small."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)
