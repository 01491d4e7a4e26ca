"""Ranked lexical search of many queries over all documents, pruned by hashed sketches.

A term's impact on a document grows with its count and shrinks with the document's length.
Each document folds the impacts of all its terms into a sketch: terms are hashed to a fixed
number of coordinates, and each coordinate keeps the largest impact.  A product of sketches
with the queries' weights, for many documents and queries at once, gives upper bounds of
their scores.  Documents are then scored exactly by falling bound, until the bound is below
the last score that still ranks, so the result is that of scoring everything.

Documents never leave their task: one pass counts, a second one ranks, and each task passes
on no more than the best documents of each query.  Queries are taken in blocks of bounded
size, two passes over the documents for each.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heapreplace
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read

#: Coordinates of a sketch.
WIDTH = 4096
#: Documents whose sketches are multiplied at once.
SKETCHES = 256
#: Covers the rounding of sums in single precision.
SLACK = np.float32(1.001)
#: Queries, and bytes of their texts, in a block.
BLOCK_QUERIES, BLOCK_BYTES = 1000, 1 << 20
#: Bytes of text split into terms at once.
PIECE = 1 << 20
#: ASCII letters in lower case; what no term holds becomes a space.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
#: Stands for a missing document id: such documents come last among equal scores.
NO_ID = 2**63


def terms(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a UTF-8 text in order, a piece of the text at a time."""
    at = 0
    text = text.translate(FOLD)
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def statistics(docs: DataFrame, wanted: frozenset[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, all terms with repeats, and for each wanted term its documents."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = total = 0
        holding = Counter()
        for text in chain.from_iterable(b.column("text") for b in batches):
            size, found = 0, set()
            for piece in terms(text.as_py()):
                size += len(piece)
                found |= shared.value.intersection(piece)
            filled += size > 0
            total += size
            holding.update(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *holding], pa.binary()), pa.array([filled, *holding.values()], pa.int64()),
             pa.array([total, *[0] * len(holding)], pa.int64())], names=["term", "docs", "terms"])

    counts = (docs.select("text").mapInArrow(count, "term binary, docs long, terms long")
              .groupBy("term").agg(F.sum("docs"), F.sum("terms")).collect())
    by_term = {r[0] and bytes(r[0]): (r[1], r[2]) for r in counts}
    filled, total = by_term.pop(None, (0, 0))
    return filled, total, {term: found for term, (found, _) in by_term.items()}


class Ranking:
    """The best documents of each query among those a task has seen.

    ``queries`` holds a dictionary of term weights for each query.
    """

    def __init__(self, queries: list[dict[bytes, int]], keep: int):
        self.queries, self.keep = queries, keep
        self.wanted = frozenset(chain.from_iterable(queries))
        self.lookup = np.zeros((WIDTH, len(queries)), np.float32)
        for i, weights in enumerate(queries):
            for term, weight in weights.items():
                self.lookup[crc32(term) % WIDTH, i] += weight
        self.best: list[list[tuple[int, int]]] = [[] for _ in queries]
        self.least = np.ones(len(queries))  # the score a document must reach to rank
        self.sketches = np.zeros((SKETCHES, WIDTH), np.float32)
        self.held: list[tuple[int, dict[bytes, int]]] = []

    def add(self, doc_id: int, counts: Counter, m: int) -> None:
        """Fold a document into its sketch; ``m`` is the weight of its length."""
        at = np.fromiter(map(crc32, counts), np.int64, len(counts)) % WIDTH
        tf = np.fromiter(counts.values(), np.int64, len(counts))
        np.maximum.at(self.sketches[len(self.held)], at,
                      (1_000_000_000 * tf // (1000 * tf + 12 * m)).astype(np.float32))
        self.held.append((doc_id, {t: 1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m)
                                   for t in self.wanted & counts.keys()}))
        if len(self.held) == SKETCHES:
            self.rank()

    def rank(self) -> None:
        """Score the documents held, by falling bound, and forget them."""
        bounds = self.sketches[:len(self.held)] @ self.lookup * SLACK
        for query in np.flatnonzero((bounds >= self.least).any(0)).tolist():
            bound, weights, best = bounds[:, query], self.queries[query], self.best[query]
            for i in np.argsort(-bound).tolist():
                if bound[i] < self.least[query]:
                    break
                doc_id, impacts = self.held[i]
                score = sum(weights[t] * impacts[t] for t in weights.keys() & impacts.keys())
                if score and len(best) < self.keep:
                    heappush(best, (score, -doc_id))
                elif score and (score, -doc_id) > best[0]:
                    heapreplace(best, (score, -doc_id))
                if len(best) == self.keep:
                    self.least[query] = best[0][0]
        self.sketches[:len(self.held)] = 0
        self.held.clear()


def search_block(docs: DataFrame, queries: list[tuple[int | None, bytes]], keep: int) -> DataFrame:
    """The ``keep`` best documents for each of a bounded number of queries."""
    counted = [Counter(chain.from_iterable(terms(text))) for _, text in queries]
    filled, total, found = statistics(docs, frozenset(chain.from_iterable(counted)))
    weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for t, n in found.items()}
    weights = [{t: n * weight[t] for t, n in c.items() if t in weight} for c in counted]
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    ids = [item for item, _ in queries]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(shared.value, keep)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                counts = Counter()
                for piece in terms(text.as_py()):
                    counts.update(piece)
                if counts:
                    m = 100 - 25 + 25 * counts.total() * filled // total
                    ranking.add(NO_ID if doc_id is None else doc_id, counts, m)
        ranking.rank()
        rows = [(query, ids[query], None if doc == -NO_ID else -doc, score)
                for query, best in enumerate(ranking.best) for score, doc in best]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.int64()] * 3))],
            names=["query", "item_id", "doc_id", "score"])

    best = docs.mapInArrow(rank, "query int, item_id long, doc_id long, score long")
    # Of many tasks' best documents, each of 32 shares is ranked before all are.
    for groups in (["query", F.pmod(F.hash("doc_id"), F.lit(32))], ["query"]):
        order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return best.select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, keep: int = 20) -> DataFrame:
    """Each item's ``keep`` highest-scoring documents: item_id, rank, doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.
    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in
    lower case.  A null or empty text has no terms and matches nothing.  Equal scores rank
    by doc_id, a missing one last.  Repeated rows of ``docs`` rank each; equal rows of
    ``items`` count once, and rows that share an item_id with other texts rank apart.
    """
    plain = [df.select(F.col(key).cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
             for df, key in ((docs, "doc_id"), (items, "item_id"))]
    queries = plain[1].distinct()
    size = queries.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    blocks = 1 + max(size[0] // BLOCK_QUERIES, size[1] // BLOCK_BYTES)
    found = None
    for block in range(blocks):
        chosen = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        part = search_block(plain[0], [(r[0], bytes(r[1])) for r in chosen.collect()], keep)
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find leaked test questions."""
    return search(read(spark, base, "documents"), read(spark, base, "benchmark"))
