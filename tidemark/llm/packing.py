"""Packing token sequences by exact complements first and best fit for the rest.

How well pieces fill a sequence depends only on their lengths, so the plan is made
on the counts per length: at most ``capacity`` numbers, whatever the corpus size.
The plan says which lengths share a sequence and how often; each piece then finds
its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import vocabulary
from tidemark.llm.corpus import read, slices, vocabulary_file
from tidemark.plans.common import materialize

PIECES = "piece int, start long, length long, ids_crc32 long"
#: Pieces of one length are numbered in groups of about this many.
GROUP = 200_000


class Complements:
    """Lengths still available, with an index of the pairs that reach each sum."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.pairs: dict[int, tuple[int, int] | None] = {}

    def pair(self, total: int, held: tuple[int, ...]) -> tuple[int, int] | None:
        """Two lengths with this sum, available together with ``held``, the largest first."""
        found = self.pairs.get(total, ())
        if found is None or found and self.times((*held, *found)):
            return found
        low = np.arange(1, total // 2 + 1)
        enough = (self.left[low] > 0) & (self.left[total - low] > 0)
        if total % 2 == 0 and len(low):
            enough[-1] = self.left[total // 2] > 1
        spots = np.flatnonzero(enough)
        if not len(spots):
            self.pairs[total] = None
        # A length is in one pair only, so each held length rules out at most one.
        for small in low[spots[:len(held) + 1]].tolist():
            if self.times((*held, total - small, small)):
                self.pairs[total] = (total - small, small)
                return self.pairs[total]
        return None

    def fill(self, first: int, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths that fill ``gap`` exactly, available together with ``first``."""
        if self.times((first, gap)):
            return (gap,)
        if found := self.pair(gap, (first,)):
            return found
        for third in np.flatnonzero(self.left[:gap])[::-1].tolist():
            if found := self.pair(gap - third, (first, third)):
                return (third, *found)
        return None

    def times(self, lengths: tuple[int, ...]) -> int:
        """How many sequences with these lengths the available pieces allow."""
        return min(int(self.left[x]) // lengths.count(x) for x in set(lengths))


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """Sequences as ``(how many alike, [(length, pieces of it), ...])``.

    ``counts[n]`` is the number of pieces of length n; the last index is the capacity.
    """
    capacity, stock, plan = len(counts) - 1, Complements(counts), []
    for first in range(capacity, 0, -1):
        while stock.left[first]:
            rest = stock.fill(first, capacity - first) if first < capacity else ()
            if rest is None:
                break
            alike = (first, *rest)
            times = stock.times(alike)
            for length in alike:
                stock.left[length] -= times
            plan.append((times, [(x, alike.count(x)) for x in dict.fromkeys(alike)]))
    # Best fit, longest first, over groups of equally filled sequences.
    gaps: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        count = int(stock.left[length])
        for gap in sorted(g for g in gaps if g >= length):
            while count and gaps[gap]:
                times, held = gaps[gap].pop()
                each = min(gap // length, -(-count // times))
                used = min(times, count // each)
                if used < times:
                    gaps[gap].append((times - used, held))
                gaps[gap - each * length].append((used, [*held, (length, each)]))
                count -= used * each
        each = capacity // length
        for times, pieces in ((count // each, each), (1, count % each)):
            if times and pieces:
                gaps[capacity - pieces * length].append((times, [(length, pieces)]))
    return plan + [group for groups in gaps.values() for group in groups]


def places(plan: list[tuple[int, list[tuple[int, int]]]]) -> pd.DataFrame:
    """For runs of ranks within a length: the first sequence, pieces in each, and offset there."""
    taken, rows, sequence = defaultdict(int), [], 0
    for times, held in plan:
        offset = 0
        for length, each in held:
            rows.append((length, taken[length], sequence, each, offset))
            taken[length] += times * each
            offset += length * each
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "each", "offset"]).sort_values(
        ["length", "rank"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every piece gets a place; repeated rows get one each.  A null length or one out of
    range is an error.  No pieces give no sequences.  Columns with the new names are replaced.
    ``pieces`` is read three times, so give it as a stored table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    wrong = pieces.where(F.col("length").isNull() | ~F.col("length").between(1, capacity))
    if wrong.take(1):
        raise ValueError(f"a piece's length must be from 1 to {capacity}")
    columns = pieces.columns
    groups = max(1, -(-pieces.count() // GROUP))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups)).cast("int"))
    sizes = dealt.groupBy("length", "_group").count()
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in sizes.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = count
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0))
                          .alias("_start"))
    own = Window.partitionBy("length", "_group").orderBy(*columns)
    ranked = dealt.withColumn("_rank", F.row_number().over(own) - 1).join(
        starts, ["length", "_group"]).select(*columns, (F.col("_rank") + F.col("_start"))
                                             .alias("_rank"))
    table = places(plan_sequences(counts))
    key = table["length"].to_numpy() << 48 | table["rank"].to_numpy()
    spot = {c: table[c].to_numpy() for c in ("rank", "sequence", "each", "offset")}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy().astype(np.int64)
            rank = batch.column("_rank").to_numpy()
            at = np.searchsorted(key, length << 48 | rank, side="right") - 1
            nth = rank - spot["rank"][at]
            sequence = spot["sequence"][at] + nth // spot["each"][at]
            offset = spot["offset"][at] + nth % spot["each"][at] * length
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(sequence), pa.array(offset)],
                names=[*columns, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def token_pieces(docs: DataFrame, path: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Cut each document's ids and a closing ``end`` id into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length and ids_crc32 (of the little-endian 32-bit ids).
    A null or empty text is one piece that holds only the closing id.
    """
    close, width = int(end).to_bytes(4, "little"), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in (part for whole in batches for part in slices(whole, 2000)):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(),
                                bpe.encode(batch.column("text").to_pylist())):
                ids += close
                for k, at in enumerate(range(0, len(ids), width)):
                    cut = ids[at:at + width]
                    rows.append((doc, k, at // 4, len(cut) // 4, zlib.crc32(cut)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {PIECES}")


def pack_documents(docs: DataFrame, path: str, capacity: int = 2048) -> DataFrame:
    """Tokenize documents and pack their pieces; see :func:`token_pieces` and :func:`pack`."""
    return pack(materialize(token_pieces(docs, path, capacity)), capacity)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 2048."""
    return pack_documents(read(spark, base, "documents"), vocabulary_file("word_bpe_49k.json"))
