"""Connected components of a link table, without gathering links in one place."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.common import materialize


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links a-b with the smallest node each can reach, itself left out."""
    nodes, index = np.unique(np.append(a, b), return_inverse=True)
    left, right = index[:len(a)], index[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links by one link per node, to the smallest node it reaches there."""
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        a = np.append(a, batch.column(0).to_numpy())
        b = np.append(b, batch.column(1).to_numpy())
        if len(a) > 2_000_000:
            a, b = smallest_reachable(a, b)
    node, parent = smallest_reachable(a, b)
    yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(parent)], names=["node", "parent"])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) of every linked node.

    ``links`` has two long columns without nulls; direction, repeats and self-links don't
    matter.  The smallest node of each component has no row.  Each partition shrinks its links;
    then the different parents that a node got are linked with the smallest of them, until
    every node has one parent.  Last, parents are followed to their root.
    """
    a, b = links.columns
    tree = links.select(F.col(a).alias("node"), F.col(b).alias("parent"))
    while True:
        # Each partition gives a node one parent, so a node has no more than there are partitions.
        met = tree.mapInArrow(shrink, "node long, parent long").groupBy("node").agg(
            F.min("parent").alias("least"), F.collect_set("parent").alias("parents"))
        tree = materialize(met.select(
            F.explode(F.concat(F.array("node"), F.array_remove("parents", F.col("least")))).alias("node"),
            F.col("least").alias("parent"), (F.size("parents") > 1).alias("several")))
        several, tree = tree.where("several"), tree.drop("several")
        if not several.take(1):
            break
    above = tree.select(F.col("node").alias("parent"), F.col("parent").alias("upper"))
    while tree.join(above, "parent", "left_semi").take(1):
        tree = materialize(tree.join(above, "parent", "left").select(
            "node", F.coalesce("upper", "parent").alias("parent")))
        above = tree.select(F.col("node").alias("parent"), F.col("parent").alias("upper"))
    return tree.withColumnRenamed("parent", "component")
