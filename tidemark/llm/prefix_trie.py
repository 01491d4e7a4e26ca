"""Prefix tree of conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  A turn's digest includes the digest of
all turns before it, so one value names a whole prefix and equal prefixes meet by it.

Each task inserts its conversations into a z-fast trie.  Only nodes where conversations end
or part are stored, hashed by a handle: the prefix whose length, within the node's edge, is
divisible by the highest power of two.  A binary search over such lengths finds where a new
conversation leaves the trie, with few lookups however long it is.  Full tries are expanded
to one row per prefix and added up over all tasks, so a prefix that very many conversations
share is one row per trie.  A conversation is inserted in stretches of limited length, each
in a trie of its own below the prefix that the last one reached.

Sums over a node's subtree need no walk through the tree.  Each node belongs to its smallest
conversation.  A conversation saves the turns of the nodes that belong to others and adds a
leaf if its last node is a leaf of its own; a second round of tries adds both up by prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import slices
from tidemark.plans.common import materialize

#: Digest of the empty prefix.
ROOT = bytes(16)
#: Turns in a stretch, and in all stretches that a trie holds.
STRETCH, TURNS = 1024, 500_000
#: Conversation ids joined to text at once: two to this power.
ID_BITS = 12
#: Shares in which the children of one node are looked up.
SHARES = 256

PATHS = "conv_id long, depth long, prefixes array<binary>, chars array<long>, last boolean"
SUMS = "prefix binary, parent binary, depth long, before long, least long, a long, b long, c long"


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` with the most factors of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A compacted node: the prefixes ``low + 1`` to ``high`` of ``path``, and sums at its end."""

    __slots__ = ("path", "chars", "low", "high", "parent", "children", "least", "sums")

    def __init__(self, path: list[bytes], chars: list[int], low: int, high: int, parent: Node | None):
        self.path, self.chars, self.low, self.high, self.parent = path, chars, low, high, parent
        self.children: dict[bytes, Node] = {}
        self.least: int | None = None
        self.sums = [0, 0, 0]

    def add(self, least: int, sums: list[int]) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.sums = [x + y for x, y in zip(self.sums, sums)]


class Trie:
    """Z-fast trie over lists of prefix digests that start with the same one."""

    def __init__(self, path: list[bytes], chars: list[int]):
        self.root = Node(path, chars, -1, 0, None)
        self.handles: dict[bytes, Node] = {}
        self.nodes = [self.root]

    def exit_node(self, path: list[bytes], end: int) -> Node:
        """The deepest node whose handle is a prefix of ``path[:end + 1]``."""
        node, low, high = self.root, 0, end
        while low < high:
            middle = fattest(low, high)
            if found := self.handles.get(path[middle]):
                node, low = found, found.high
            else:
                high = middle - 1
        return node

    def grow(self, path: list[bytes], chars: list[int], low: int, high: int, parent: Node) -> Node:
        node = Node(path, chars, low, high, parent)
        parent.children[path[low + 1]] = node
        self.handles[path[fattest(low, high)]] = node
        self.nodes.append(node)
        return node

    def split(self, node: Node, at: int) -> Node:
        """Cut a node's edge at depth ``at``; return the new upper node."""
        del self.handles[node.path[fattest(node.low, node.high)]]
        upper = self.grow(node.path, node.chars, node.low, at, node.parent)
        node.low, node.parent = at, upper
        upper.children[node.path[at + 1]] = node
        self.handles[node.path[fattest(at, node.high)]] = node
        return upper

    def insert(self, path: list[bytes], chars: list[int], end: int) -> Node:
        """The node for ``path[:end + 1]``, made if it isn't there."""
        node = self.exit_node(path, end)
        if node.high < end and node.path[node.high] == path[node.high]:
            below = node.children.get(path[node.high + 1])
            if below is None:
                return self.grow(path, chars, node.high, end, node)
            node = below
        # The path ends on this node's edge, or leaves it after the last digest they share.
        same, differ = max(node.low, 0), min(node.high, end) + 1
        while differ - same > 1:
            middle = (same + differ) // 2
            same, differ = (middle, differ) if node.path[middle] == path[middle] else (same, middle)
        if same < node.high:
            node = self.split(node, same)
        return node if same == end else self.grow(path, chars, same, end, node)

    def expand(self) -> Iterator[tuple]:
        """One row per prefix: its digest, its parent's, its depth, the characters before its last
        turn, and the sums over everything that starts with it."""
        for node in sorted(self.nodes, key=lambda n: -n.high):
            if node.parent:
                node.parent.add(node.least, node.sums)
            for at in range(node.low + 1, node.high + 1):
                parent, before = (node.path[at - 1], node.chars[at - 1]) if at else (None, 0)
                yield node.path[at], parent, at, before, node.least, *node.sums


def sums_by_prefix(paths: DataFrame) -> DataFrame:
    """For every distinct prefix: the smallest ``least``, and sums of a, b and c.

    ``paths`` has stretches as :func:`conversation_paths` returns them, cut at the depth up to
    which their values count.  ``before`` has the characters before a prefix's last turn.
    """
    schema = pa.schema([("prefix", pa.binary()), ("parent", pa.binary()),
                        *((name, pa.int64()) for name in ("depth", "before", "least", "a", "b", "c"))])

    def expanded(tries: dict[bytes, tuple[int, Trie]]) -> Iterator[pa.RecordBatch]:
        rows = ((prefix, parent, start + at, *values) for start, trie in tries.values()
                for prefix, parent, at, *values in trie.expand()
                if at or not start)  # a later stretch starts with a prefix of the one before
        while part := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)],
                                             schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[bytes, tuple[int, Trie]] = {}
        held = 0
        for batch in (part for whole in batches for part in slices(whole, 500)):
            for row in batch.to_pylist():
                path, chars = row["prefixes"], row["chars"]
                if path[0] not in tries:
                    tries[path[0]] = row["depth"], Trie(path, chars)
                node = tries[path[0]][1].insert(path, chars, len(path) - 1)
                node.add(row["least"], [row["a"], row["b"], row["c"]])
                held += len(path)
            if held > TURNS:
                yield from expanded(tries)
                tries, held = {}, 0
        yield from expanded(tries)

    return (paths.select("depth", "prefixes", "chars", "least", "a", "b", "c").mapInArrow(run, SUMS)
            .groupBy("prefix", "parent", "depth", "before")
            .agg(F.min("least").alias("least"), *(F.sum(k).alias(k) for k in "abc")))


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Stretches of prefix digests of every conversation.

    ``depth`` is the number of turns before the stretch; ``prefixes`` starts with the digest of
    these, and ``chars`` has the characters up to each prefix.  ``last`` marks the last stretch.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()),
                        ("prefixes", pa.list_(pa.binary())), ("chars", pa.list_(pa.int64())),
                        ("last", pa.bool_())])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        now = None
        for batch in batches:
            for conv, digest, chars in zip(*(batch.column(c).to_pylist()
                                             for c in ("conv_id", "digest", "chars"))):
                if now is None or now["conv_id"] != conv:
                    if now:
                        yield now | {"last": True}
                    now = {"conv_id": conv, "depth": 0, "prefixes": [ROOT], "chars": [0]}
                if digest is None:
                    continue
                if len(now["prefixes"]) > STRETCH:
                    yield now | {"last": False}
                    now = {"conv_id": conv, "depth": now["depth"] + STRETCH,
                           "prefixes": now["prefixes"][-1:], "chars": now["chars"][-1:]}
                now["prefixes"].append(hashlib.blake2b(now["prefixes"][-1] + digest,
                                                       digest_size=16).digest())
                now["chars"].append(now["chars"][-1] + chars)
        if now:
            yield now | {"last": True}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in stretches(batches):
            rows.append(row)
            held += len(row["prefixes"])
            if held > 50_000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    plain = turns.select(F.col("conv_id").cast("long"), "turn", digest.alias("digest"),
                         F.length(text).cast("long").alias("chars"))
    listed = conversations.select(F.col("conv_id").cast("long")).distinct()
    return (plain.unionByName(listed, allowMissingColumns=True).where("conv_id IS NOT NULL")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
            .mapInArrow(run, PATHS))


def digests_of_ids(ids: DataFrame) -> DataFrame:
    """For each ``prefix``, the SHA-256 of its conversation ids, ascending and joined by commas.

    Ids are joined in ranges first.  One task then adds a prefix's ranges to the digest in
    order, one at a time.
    """
    joined = (ids.groupBy("prefix", F.shiftright("conv_id", ID_BITS).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
                   .alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = state = None
        for batch in batches:
            done = []
            for prefix, text in zip(batch.column("prefix").to_pylist(), batch.column("ids")):
                if prefix == now:
                    state.update(b",")
                else:
                    if state:
                        done.append((now, state.hexdigest()))
                    now, state = prefix, hashlib.sha256()
                state.update(text.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                              pa.array([d[1] for d in done], pa.string())],
                                             names=["prefix", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()),
                                              pa.array([state.hexdigest()])],
                                             names=["prefix", "ends_sha256"])

    return (joined.repartition("prefix").sortWithinPartitions("prefix", "range")
            .mapInArrow(run, "prefix binary, ends_sha256 string"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct prefix of the conversations, one row each.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Null roles and texts
    are empty.  Turns are ordered by turn, null first, and equal ones in any order that depends
    on their content alone.  Rows without a conv_id are left out.  ``conversations`` may list
    further conv_ids, for conversations without turns.

    A node is named by its smallest conversation and its depth.  Its parent has one turn less.
    ``n_convs`` conversations start with it, ``n_children`` nodes are one turn deeper, and
    ``n_leaves`` nodes without children are in its subtree, itself included.  ``saved_chars``
    are the characters that needn't be processed again in its subtree if each node is processed
    once.  ``ends_sha256`` is the digest of the ids of conversations that end here.
    """
    listed = turns.select("conv_id")
    if conversations is not None:
        listed = listed.unionByName(conversations.select("conv_id"))
    paths = materialize(conversation_paths(turns, listed))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    values = F.col("conv_id").alias("least"), one.alias("a"), none.alias("b"), none.alias("c")
    counted = materialize(sums_by_prefix(paths.select("*", *values)).select(
        "prefix", "parent", "depth", "before", F.col("least").alias("conv_id"),
        F.col("a").alias("n_convs")))
    children = (counted.where("parent IS NOT NULL").groupBy(F.col("parent").alias("prefix"))
                .agg(F.count("*").alias("n_children")))
    nodes = materialize(counted.join(children, "prefix", "left").fillna(0, ["n_children"]))
    below = sums_by_prefix(shares_of_conversations(paths, nodes)).select(
        "prefix", F.col("a").alias("n_leaves"), (F.col("c") - F.col("b") * F.col("before"))
        .alias("saved_chars"))
    ends = digests_of_ids(paths.where("last").select(F.element_at("prefixes", -1).alias("prefix"),
                                                     "conv_id"))
    return (nodes.join(parents(nodes), "prefix", "left").join(below, "prefix", "left")
            .join(ends, "prefix", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    "saved_chars", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
                    .alias("ends_sha256")))


def shares_of_conversations(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """What each conversation adds to the nodes above: its leaf, and the characters it saves.

    It saves the turns it shares with a smaller conversation.  At a node among these, that is
    all characters up to the last of them (c), less those before the node, once for each
    such conversation (b).
    """
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"),
                                         F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    size = F.size("prefixes").cast("long")
    known = paths.join(owned, "conv_id", "left").withColumn(
        "shared", F.least(F.coalesce(F.col("first") - F.col("depth"), size), size).cast("int"))
    reached = F.when(F.col("shared") > 0, F.get("chars", F.col("shared") - 1))
    known = known.withColumn("saved", F.max(reached).over(Window.partitionBy("conv_id")))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    leaves = known.where("leaf = 1").select(
        "depth", "prefixes", "chars", F.col("conv_id").alias("least"), one.alias("a"), none.alias("b"),
        none.alias("c"))
    saved = known.where("shared > 0").select(
        "depth", F.slice("prefixes", F.lit(1), F.col("shared")).alias("prefixes"), "chars",
        F.col("conv_id").alias("least"), none.alias("a"), one.alias("b"), F.col("saved").alias("c"))
    return leaves.unionByName(saved)


def parents(nodes: DataFrame) -> DataFrame:
    """The smallest conversation of each node's parent.

    A node can have very many children; they look it up in shares, so none of the joins has
    them all under one key.
    """
    asked = nodes.where("parent IS NOT NULL").select(
        "prefix", "parent", F.pmod(F.hash("prefix"), F.lit(SHARES)).alias("share"))
    found = asked.select("parent", "share").distinct().join(
        nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return asked.join(found, ["parent", "share"]).select("prefix", "parent_conv_id")
