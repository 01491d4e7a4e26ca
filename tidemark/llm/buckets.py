"""Comparing the members of hash buckets without gathering a large bucket in one task.

Large buckets are cut into blocks.  ``sample_meetings`` sends each member to one block, where
it meets only the others of that block.  ``spread`` lets any two members meet in exactly one
place: a member goes to one place for each block that it must be compared with, and no place
holds more than about two blocks.  Members known to belong together needn't meet each other,
so they go only where the rest of the bucket is.  Places are dealt out over groups of similar
size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.plans.common import materialize

#: Members in a block.
BLOCK = 4_000
#: Rows that one group of places holds on average.
GROUP = 20_000


def blocks(size: Column) -> Column:
    return F.ceil(size / BLOCK).cast("int")


def grouped(places: DataFrame) -> DataFrame:
    """Stored places with their group."""
    places = materialize(places)
    return places.withColumn("group", F.pmod("place", F.lit(max(1, places.count() // GROUP))))


def sample_meetings(members: DataFrame, turn: int) -> DataFrame:
    """One place for each row of (bucket, size, key, ...), in other company every turn.

    Adds the same columns as ``spread``.
    """
    own = F.pmod(F.hash("bucket", "key", F.lit(turn)), blocks(F.col("size")))
    return grouped(members.withColumn("own", own)
                   .withColumn("place", F.xxhash64("bucket", "own"))
                   .withColumn("within", F.lit(True)).drop("bucket", "size"))


def spread(members: DataFrame) -> DataFrame:
    """Deal out rows of (bucket, size, key, ...) to places where all that must meet do.

    ``settled`` may mark members of a bucket that needn't meet each other, with their number
    in every row of the bucket as ``settled_size``.  Adds place, own (the member's block),
    within (whether the place is for members of one block) and group; drops the columns named.
    """
    if "settled" not in members.columns:
        members = members.withColumns({"settled": F.lit(False), "settled_size": F.lit(0)})
    # Blocks of settled members come first; the others' follow.
    numbered = (members.withColumn("first", blocks(F.col("settled_size")))
                .withColumn("rest", blocks(F.col("size") - F.col("settled_size"))))
    block = F.pmod(F.hash("bucket", "key"), F.when(F.col("settled"), F.col("first"))
                   .otherwise(F.col("rest")))
    start = F.when(F.col("settled"), F.col("first")).otherwise(0)
    return grouped(
        numbered.withColumn("own", F.when(F.col("settled"), block).otherwise(F.col("first") + block))
        .withColumn("other", F.explode(F.sequence(start, F.col("first") + F.col("rest") - 1)))
        .withColumn("place", F.xxhash64("bucket", F.least("own", "other"),
                                        F.greatest("own", "other")))
        .withColumn("within", F.col("own") == F.col("other"))
        .drop("bucket", "size", "settled", "settled_size", "first", "rest", "other"))


def meetings(place: np.ndarray, own: np.ndarray, within: np.ndarray
             ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs to compare, in batches; rows must be sorted by place."""
    row, step = np.arange(len(place)), 1
    while len(row := row[row + step < len(place)]):
        row = row[place[row] == place[row + step]]
        pair = row[within[row] | (own[row] != own[row + step])]
        yield pair, pair + step
        step += 1
