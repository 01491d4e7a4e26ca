"""Near-duplicate vectors: cells of the E8 lattice find candidates, their cosine decides.

Each table projects unit vectors at random to two points of 8 dimensions and takes the
lattice points nearest to them as the vector's cell.  A vector also looks into one
neighbouring cell per table, the one that it misses by the least.  Two vectors are compared
when one of them lives in a cell that both are in.  Equal vectors count as one with copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import lattice
from tidemark.llm.buckets import meetings, spread
from tidemark.llm.components import components, smallest_reachable
from tidemark.llm.corpus import read
from tidemark.llm.shingles import mix
from tidemark.plans.common import materialize

#: Tables, 8-dimensional points per cell, and cell density; together they find 99 % of the
#: pairs at a cosine of 0.93 and more of the closer ones.
TABLES, POINTS, SCALE = 32, 2, 0.6


def cells(unit: np.ndarray) -> np.ndarray:
    """Per vector and table: keys of its own cell and of the neighbour it probes."""
    rng = np.random.default_rng(unit.shape[1])
    weights = rng.integers(0, 2**63, 8 * POINTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    keys = np.empty((len(unit), TABLES, 2), np.uint64)

    def key(points: np.ndarray, table: int) -> np.ndarray:
        twice = np.rint(2 * points).astype(np.int64).view(np.uint64)
        return mix((twice * weights).sum(axis=1) + np.uint64(table))

    for table in range(TABLES):
        found, other, extra = [], [], []
        for _ in range(POINTS):
            x = unit @ (rng.normal(size=(unit.shape[1], 8)) * SCALE)
            point = lattice.nearest(x)
            near, more = lattice.neighbours(x, point, 1)
            found.append(point)
            other.append(near[:, 0])
            extra.append(more[:, 0])
        home, swap = np.hstack(found), np.argmin(extra, axis=0)
        probe = home.copy()
        for k in range(POINTS):
            row = swap == k
            probe[row, 8 * k:8 * k + 8] = other[k][row]
        keys[:, table, 0], keys[:, table, 1] = key(home, table), key(probe, table)
    return keys


def matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def with_cells(nodes: DataFrame) -> DataFrame:
    """Unit vectors as binary, their cell keys as binary, and the buckets to look into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            size = lists.value_lengths().to_numpy()
            label = batch.column("label_key").to_numpy().view(np.uint64)
            for width in np.unique(size):
                rows = np.flatnonzero(size == width)
                values = lists.take(pa.array(rows)).flatten().to_numpy().reshape(-1, width)
                values = values / np.abs(values).max(axis=1, keepdims=True)
                unit = values / np.linalg.norm(values, axis=1, keepdims=True)
                keys = cells(unit)
                bucket = mix(keys + label[rows, None, None]).view(np.int64)
                ends = np.arange(0, 2 * TABLES * len(rows) + 1, 2 * TABLES, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(rows)),
                     batch.column("copies").take(pa.array(rows)),
                     pa.array([u.tobytes() for u in unit], pa.binary()),
                     pa.array([k.tobytes() for k in keys.astype(np.uint32)], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket.ravel()))],
                    names=["key", "copies", "unit", "cells", "buckets"])

    return nodes.mapInArrow(run, "key long, copies long, unit binary, cells binary, "
                                 "buckets array<long>")


def count_links(table: pa.Table, cosine: float) -> pa.Table:
    """Links found in one group of places: copies linked per vector, and who reaches whom.

    A pair may meet in several tables; it counts in the first, and there in the cell of the
    smaller key if each looks into the other's cell.
    """
    table = table.combine_chunks().sort_by("place")
    place, own, key, copies, spot = (table[c].to_numpy() for c in
                                     ("place", "own", "key", "copies", "pos"))
    home, number = spot % 2 == 0, spot // 2
    nodes, first, of = np.unique(key, return_index=True, return_inverse=True)
    once = table.take(pa.array(first))
    units = [np.frombuffer(u, np.float64) for u in once["unit"].to_pylist()]
    width = max(map(len, units))
    unit = np.zeros((len(units), width))
    for i, u in enumerate(units):
        unit[i, :len(u)] = u
    codes = matrix(once["cells"], np.uint32, 2 * TABLES).reshape(-1, TABLES, 2)
    links, ends = np.zeros(len(nodes), np.int64), [np.zeros((2, 0), np.int64)]
    for left, right in meetings(place, own, table["within"].to_numpy()):
        good = (home[left] | home[right]) & (key[left] != key[right])
        left, right = left[good], right[good]
        good = np.einsum("ij,ij->i", unit[of[left]], unit[of[right]]) >= cosine
        left, right = left[good], right[good]
        x, y = codes[of[left]], codes[of[right]]
        same = x[:, :, 0] == y[:, :, 0]
        from_x, from_y = x[:, :, 1] == y[:, :, 0], x[:, :, 0] == y[:, :, 1]
        row, now = np.arange(len(left)), number[left]
        good = (same | from_x | from_y).argmax(axis=1) == now
        both = (from_x & from_y & ~same)[row, now]
        smaller = np.where(key[left] < key[right], home[left], home[right])
        good &= ~both | smaller
        left, right = left[good], right[good]
        np.add.at(links, of[left], copies[right])
        np.add.at(links, of[right], copies[left])
        ends.append(np.stack([key[left], key[right]]))
    node, parent = smallest_reachable(*np.concatenate(ends, axis=1))
    linked = links > 0
    return pa.table({"key": np.append(nodes[linked], node),
                     "links": np.append(links[linked], np.zeros(len(node), np.int64)),
                     "parent": pa.concat_arrays([pa.nulls(int(linked.sum()), pa.int64()),
                                                 pa.array(parent, pa.int64())])})


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per vector: how many others it is linked with, and its component.

    Vectors of one label are linked at a cosine of at least ``cosine``.  A vector that is
    null, empty, zero or holds null or non-finite components links with nothing, and so does
    one without a label or vec_id.  Repeated rows link with each other.  Vectors of different
    lengths never link.  Returns vec_id, n_links, component_id and kept.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & ~bad & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long"), "label",
                          F.col("embedding").cast("array<double>"))
    keyed = rows.withColumn("key", F.when(usable, F.xxhash64("label", F.size("embedding"),
                                                             "embedding")))
    nodes = materialize(keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"),
        F.xxhash64(F.first("label")).alias("label_key"), F.first("embedding").alias("embedding")))
    placed = materialize(with_cells(nodes))
    single = placed.select("key", F.posexplode("buckets").alias("pos", "bucket"))
    sizes = single.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"),
                                         F.min(F.col("pos") % 2).alias("home"))
    members = single.join(sizes.where("size > 1 AND home = 0").drop("home"), "bucket")
    found = materialize(
        spread(members).join(placed.select("key", "copies", "unit", "cells"), "key")
        .groupBy("group").applyInArrow(lambda t: count_links(t, cosine),
                                       "key long, links long, parent long"))
    known = components(found.where("parent IS NOT NULL").select("key", "parent"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    part = materialize(
        nodes.select("key", "vec_id", "copies").join(links, "key", "left")
        .join(known.withColumnRenamed("node", "key"), "key", "left")
        .select("key", "vec_id", F.coalesce("component", "key").alias("component"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    smallest = part.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    done = part.join(smallest, "component").select("key", "n_links", "component_id")
    own = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "key").join(done, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"),
        F.col("vec_id").eqNullSafe(own).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_duplicates(read(spark, base, "embeddings"))
