"""Exact duplicates: counting quotient filters find candidates, their bytes decide.

Each partition keeps its texts' 64-bit fingerprints in a counting quotient filter.
The quotient (upper bits) says which range of the filter an entry is in; within a
range only the sorted remainders and their counts are stored.  Ranges of different
partitions merge without loss, as sorted remainders of the same quotients do.  Only
texts whose fingerprint counts more than one are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read
from tidemark.plans.common import materialize

#: Fingerprints that one range holds on average when the partitions' filters are merged.
RANGE = 100_000
SPACE = "\t\n\x0b\x0c\r "


def pack_filter(prints: np.ndarray, counts: np.ndarray, bits: int) -> list[tuple[int, bytes, bytes]]:
    """A filter as rows of (quotient, sorted remainders, their counts)."""
    quotient = (prints >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(prints), np.int64)
    remainder = prints & np.uint64((1 << (64 - bits)) - 1)
    cuts = np.flatnonzero(np.diff(quotient)) + 1
    return [(int(quotient[a]), remainder[a:b].tobytes(), counts[a:b].tobytes())
            for a, b in zip([0, *cuts], [*cuts, len(prints)]) if b > a]


def add_counts(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, each with the sum of its counts."""
    if not len(prints):
        return prints, counts
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    return prints[starts], np.add.reduceat(counts, starts)


def repeated_fingerprints(prints: DataFrame, column: str) -> DataFrame:
    """The values of a long column that occur more than once, each once."""
    bits = max(0, int(prints.count() // RANGE).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.concatenate([np.zeros(0, np.uint64),
                                 *(b.column(0).to_numpy().view(np.uint64) for b in batches)])
        rows = pack_filter(*add_counts(values, np.ones(len(values), np.int64)), bits)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             names=["quotient", "remainders", "counts"])

    def merge(table: pa.Table) -> pa.Table:
        rest = np.frombuffer(b"".join(table["remainders"].to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64)
        rest, counts = add_counts(rest, counts)
        quotient = np.uint64(table["quotient"][0].as_py())
        upper = quotient << np.uint64(64 - bits) if bits else np.uint64(0)
        return pa.table({column: (rest[counts > 1] | upper).view(np.int64)})

    filters = prints.select(column).mapInArrow(
        build, "quotient long, remainders binary, counts binary")
    return filters.groupBy("quotient").applyInArrow(merge, f"{column} long")


def bare_text() -> Column:
    """The text without ASCII white space; null is empty."""
    return F.translate(F.coalesce("text", F.lit("")), SPACE, "")


def text_digest() -> Column:
    """SHA-256 of the text without white space."""
    return F.sha2(bare_text(), 256)


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: the document its group of equal texts keeps.

    Texts are equal when they are identical without ASCII white space; null counts as
    empty, and empty texts equal each other.  The longest original text stays, then the
    smallest doc_id; a null doc_id comes last.  Repeated rows of one doc_id count each.
    Returns doc_id, keep_id, group_size, kept and text_sha256.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    keys = materialize(docs.select(
        "doc_id", F.xxhash64(bare_text()).alias("print"), text_digest().alias("text_sha256")))
    twice = materialize(repeated_fingerprints(keys, "print"))
    # Grouping by the text itself compares bytes; each task first reduces its own copies.
    groups = (docs.select("doc_id", bare_text().alias("bare"),
                          F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
              .withColumn("print", F.xxhash64("bare")).join(twice, "print", "left_semi")
              .groupBy("bare").agg(
                  F.count(F.lit(1)).alias("group_size"),
                  F.min(F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id"))["doc_id"]
                  .alias("keep_id"))
              .where("group_size > 1")
              .select(F.sha2("bare", 256).alias("text_sha256"), "group_size", "keep_id"))
    grouped = F.col("group_size").isNotNull()
    return keys.join(groups, "text_sha256", "left").select(
        "doc_id", F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (~grouped | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return mark_duplicates(read(spark, base, "documents"))
