"""Near duplicates by MinHash bands, sequential Bayesian pruning and exact verification.

Texts with the same shingle set are one node from the start.  Nodes that share a band of
their signatures are candidates.  A candidate pair's signatures are compared a batch at a
time; the pair is dropped as soon as its similarity is unlikely to reach the threshold,
given the matches so far.  Survivors are verified on their full sets.

A group of near copies would have a pair for every two members, so only pairs that could
still join two components are verified.  In the first passes each node is tried with the most
similar other one it meets.  The last pass takes every likely pair that is left, and verifies
it where the two meet, so that pairs are never written out.  Large buckets are cut into blocks,
so no task gets a whole one.  In the first passes a node meets one block of each bucket.  In the
last, nodes of a large bucket's main component meet only those outside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import buckets
from tidemark.llm.buckets import meetings, sample_meetings, spread
from tidemark.llm.components import components
from tidemark.llm.corpus import read
from tidemark.llm.shingles import groups_of, mix, shingle_sets
from tidemark.plans.common import materialize

#: 28 bands of 4 values miss a pair of similarity 0.75 with probability 0.00002.
BANDS, ROWS, BATCH = 28, 4, 16
HASHES = BANDS * ROWS
#: Shared share of the union that makes two texts near duplicates, in percent.
PERCENT = 75
#: Chance of wrongly dropping a pair at which the sequential test stops.
MISS = 1e-5
#: Pairs that are compared together, shingles gathered for it at once, and pairs remembered as done.
PAIRS, AT_ONCE, REMEMBERED = 100_000, 2_000_000, 4_000_000
_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 2**63, HASHES, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        part = shingles[at:at + 2048, None] * FACTORS + SHIFTS
        np.minimum(least, part.min(axis=0), out=least)
    return least


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a whole set; equal sets have equal keys."""
    return int(mix(np.sum(mix(shingles + np.uint64(1)), keepdims=True)
                   + np.uint64(len(shingles)))[0].view(np.int64))


@cache
def needed_matches() -> dict[int, int]:
    """After n compared values: the fewest matches at which a pair may still be similar.

    With a uniform prior on the similarity, a pair goes on while the posterior probability
    of at least ``PERCENT`` is ``MISS`` or more.  One-byte values also match by chance.
    """
    s = np.linspace(0, 1, 4001)
    match, needed = s + (1 - s) / 256, {}
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            logs = m * np.log(match) + (n - m) * np.log(np.maximum(1 - match, 1e-300))
            weight = np.exp(logs - logs.max())
            if weight[s >= PERCENT / 100].sum() >= MISS * weight.sum():
                needed[n] = m
                break
    return needed


def surviving(values: np.ndarray, left: np.ndarray, right: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of signatures pass every batch, and how many values they share."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for n, needed in needed_matches().items():
        cut = slice(n - BATCH, n)
        matches = matches + (values[left[alive], cut] == values[right[alive], cut]).sum(axis=1)
        good = matches >= needed
        alive, matches = alive[good], matches[good]
    return alive, matches


def texts_of(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def sketch(docs: DataFrame) -> DataFrame:
    """Per document: text hash, set size, set key, one-byte signature values and band keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            texts = texts_of(batch)
            for start, end in groups_of(texts):
                sizes, keys, values, bands = [], [], [], []
                for shingles in shingle_sets(texts[start:end]):
                    least = mix(signature(shingles))
                    sizes.append(len(shingles))
                    keys.append(set_key(shingles))
                    values.append(least.astype(np.uint8).tobytes())
                    rows = least.reshape(BANDS, ROWS)
                    joined = rows[:, 0]
                    for k in range(1, ROWS):
                        joined = mix(joined) + rows[:, k]
                    bands.append(mix(joined + band).view(np.int64))
                ends = np.arange(0, BANDS * (end - start) + 1, BANDS, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, end - start),
                     batch.column("text_hash").slice(start, end - start),
                     pa.array(sizes, pa.int64()),
                     pa.array(keys, pa.int64()), pa.array(values, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands)))],
                    names=["doc_id", "text_hash", "n_shingles", "key", "values", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
                       ).mapInArrow(run, "doc_id long, text_hash long, n_shingles long, key long, "
                                         "values binary, bands array<long>")


def matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def full_sets(keys: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The shingle set of each key, stored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch)
            for start, end in groups_of(texts):
                found = shingle_sets(texts[start:end])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([set_key(s) for s in found], pa.int64()),
                     pa.array([s.tobytes() for s in found], pa.binary())], names=["key", "set"])

    ids = nodes.join(keys.distinct(), "key", "left_semi").select("doc_id")
    return materialize(docs.select(F.col("doc_id").cast("long"), "text")
                       .join(ids, "doc_id", "left_semi")
                       .mapInArrow(run, "key long, set binary").dropDuplicates(["key"]))


def similar(x: bytes, y: bytes) -> bool:
    """Whether two full sets share enough of their union."""
    a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    shared = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


class FullSets:
    """Full sets by number, to compare one with many others at once."""

    def __init__(self, sets: list[bytes]) -> None:
        self.sizes = np.array([len(s) // 8 for s in sets], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        distinct, shingles = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
        self.shingles, self.mark = shingles.astype(np.int32), np.zeros(len(distinct), bool)

    def similar(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether sets x[i] and y[i] share enough of their union; best with equal x together."""
        sizes, shared = self.sizes[y], np.zeros(len(x), np.int64)
        new = (np.diff(x) != 0) | (np.diff(np.cumsum(sizes) // AT_ONCE) != 0)
        edges = [0, *(np.flatnonzero(new) + 1).tolist(), len(x)]
        for low, high in zip(edges, edges[1:] if len(x) else []):
            start = self.starts[x[low]]
            own = self.shingles[start:start + self.sizes[x[low]]]
            self.mark[own] = True
            size = sizes[low:high]
            begins = np.cumsum(size) - size
            at = np.arange(size.sum()) + np.repeat(self.starts[y[low:high]] - begins, size)
            shared[low:high] = np.add.reduceat(self.mark[self.shingles[at]], begins, dtype=np.int64)
            self.mark[own] = False
        return 100 * shared >= PERCENT * (self.sizes[x] + sizes - shared)


def each_once(pairs: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], number: np.ndarray
              ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows as pairs of their numbers, many at a time; repeated ones are left out."""
    seen, held, waiting = np.zeros(0, np.int64), [], 0
    for last, (left, right, _) in chain(((False, p) for p in pairs), [(True, ([], [], []))]):
        x, y = number[np.asarray(left, np.int64)], number[np.asarray(right, np.int64)]
        held.append(np.minimum(x, y) << 32 | np.maximum(x, y))
        waiting += len(x)
        if waiting > PAIRS or last and waiting:
            new = np.sort(np.concatenate(held))
            new = new[np.append(True, new[1:] != new[:-1])]
            if len(seen):
                new = new[seen[np.minimum(np.searchsorted(seen, new), len(seen) - 1)] != new]
            seen = np.sort(np.append(seen, new)) if len(seen) < REMEMBERED else new
            held, waiting = [], 0
            yield new >> 32, new & 0xFFFFFFFF


def verify(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())
            good = [i for i, (x, y) in enumerate(both) if similar(x, y)]
            yield batch.select(["a", "b"]).take(pa.array(good, pa.int64()))

    pairs = materialize(pairs)
    full = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("key")), nodes, docs)
    both = pairs.join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b")
    return materialize(both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long"))


def open_buckets(shared: DataFrame, known: DataFrame | None) -> DataFrame:
    """Members of the buckets that nodes of different components share."""
    placed = shared.withColumn("component", F.col("key"))
    if known:
        placed = shared.join(known.withColumnRenamed("node", "key"), "key", "left").select(
            "bucket", "key", F.coalesce("component", "key").alias("component"))
    split = (placed.groupBy("bucket").agg(F.min("component").alias("low"),
                                          F.max("component").alias("high"),
                                          F.count(F.lit(1)).alias("size"))
             .where("low < high").select("bucket", "size"))
    return placed.join(split, "bucket")


def with_settled(members: DataFrame) -> DataFrame:
    """Mark the members of each large bucket's main component, which needn't meet each other."""
    members = materialize(members)
    main = (members.where(F.col("size") > buckets.BLOCK).groupBy("bucket", "component").count()
            .groupBy("bucket").agg(F.max(F.struct("count", "component")).alias("main")))
    return members.join(main, "bucket", "left").select(
        "bucket", "size", "key", "component",
        F.coalesce(F.col("component") == F.col("main.component"), F.lit(False)).alias("settled"),
        F.coalesce("main.count", F.lit(0)).alias("settled_size"))


def likely(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of a table sorted by place that are likely pairs, with their shared values."""
    place, component, own = (table[c].to_numpy() for c in ("place", "component", "own"))
    values = matrix(table["values"])
    for left, right in meetings(place, own, table["within"].to_numpy()):
        new = component[left] != component[right]
        left, right = left[new], right[new]
        good, matches = surviving(values, left, right)
        yield left[good], right[good], matches


def best_pairs(places: DataFrame) -> DataFrame:
    """For each node of a group of places, the likely pair (a, b) with the most shared values."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("place")
        key = table["key"].to_numpy()
        top = np.full(len(key), -1)  # most shared values so far, and with which row
        for left, right, matches in likely(table):
            top[left] = np.maximum(top[left], matches << 32 | right)
            top[right] = np.maximum(top[right], matches << 32 | left)
        order = np.lexsort((top, key))
        last = order[np.append(key[order][1:] != key[order][:-1], True)]
        last = last[top[last] >= 0]
        a, b = key[last], key[top[last] & 0xFFFFFFFF]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return places.groupBy("group").applyInArrow(run, "a long, b long").distinct()


def remaining_links(places: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that join the components which still meet somewhere."""
    def run(table: pa.Table, full: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("place")
        full = full.combine_chunks().sort_by("node")
        node, sets = full["node"].to_numpy(), FullSets(full["set"].to_pylist())
        number = np.searchsorted(node, table["key"].to_numpy())
        component = np.zeros(len(node), np.int64)
        component[number] = table["component"].to_numpy()
        component = np.unique(component, return_inverse=True)[1]
        a, b = [], []
        for x, y in each_once(likely(table), number):
            apart = component[x] != component[y]
            x, y = x[apart], y[apart]
            good = sets.similar(x, y)
            for i, j in zip(x[good].tolist(), y[good].tolist()):
                if component[i] != component[j]:
                    component[component == component[j]] = component[i]
                    a.append(node[i])
                    b.append(node[j])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    places = materialize(places)
    full = full_sets(places.select("key"), nodes, docs)
    sent = places.select("group", "key").distinct().toDF("part", "node").join(
        full.withColumnRenamed("key", "node"), "node").select("part", "node", "set")
    return materialize(places.groupBy("group").cogroup(sent.groupBy("part"))
                       .applyInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: its component of texts linked by similar shingle sets.

    Two texts are linked when they share at least 75 % of the union of their distinct
    5-word shingles.  A null, empty or blank text has no shingles and links with nothing, as
    does a row without a doc_id.  Repeated rows link with each other; all of them are kept
    or dropped together.  Returns doc_id, n_shingles, component_id, kept and text_hash, which
    tells rows with the same doc_id apart.
    """
    sketches = materialize(sketch(docs))
    usable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    nodes = materialize(sketches.where(usable).groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("values").alias("values"),
        F.first("bands").alias("bands")))
    single = nodes.select("key", F.explode("bands").alias("bucket"))
    repeated = single.groupBy("bucket").count().where("count > 1").select("bucket")
    shared = materialize(single.join(repeated, "bucket"))
    signed = nodes.select("key", "values")
    links = verify(best_pairs(sample_meetings(open_buckets(shared, None), 0)
                              .join(signed, "key")), nodes, docs)
    links = links.unionByName(
        verify(best_pairs(sample_meetings(open_buckets(shared, components(links)), 1)
                          .join(signed, "key")), nodes, docs))
    rest = spread(with_settled(open_buckets(shared, components(links)))).join(signed, "key")
    known = components(links.unionByName(remaining_links(rest, nodes, docs)))
    placed = nodes.select("key", "doc_id").join(known.withColumnRenamed("node", "key"), "key",
                                                "left")
    placed = materialize(placed.select("key", "doc_id", F.coalesce("component", "key")
                                       .alias("component")))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = placed.join(smallest, "component").select("key", "component_id")
    own = F.when(usable, F.col("component_id")).otherwise(F.col("doc_id"))
    return sketches.join(found, "key", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"),
        F.col("doc_id").eqNullSafe(own).alias("kept"), "text_hash")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(read(spark, base, "documents"))
