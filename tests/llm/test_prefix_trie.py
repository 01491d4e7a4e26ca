"""The prefix tree of conversations against one built by brute force."""

import hashlib
import random

import pytest

from tidemark.llm import prefix_trie


def plain_nodes(conversations):
    """Every node, from the definition; conversations maps ids to lists of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    rows = set()
    for node, convs in members.items():
        inside = [n for n in members if n[:len(node)] == node]
        children = {n for n in inside if len(n) == len(node) + 1}
        leaves = [n for n in inside if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                  len(children), len(leaves),
                  sum((len(members[n]) - 1) * len(n[-1][1]) for n in inside if n),
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("stretch, turns", [(1024, 500_000), (3, 40)])
def test_nodes_equal_brute_force(spark, monkeypatch, stretch, turns):
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    monkeypatch.setattr(prefix_trie, "TURNS", turns)
    monkeypatch.setattr(prefix_trie, "ID_BITS", 3)
    rng = random.Random(7)
    # Made-up turns with few different texts, so that many openings are shared.
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["", "a", "é🙂"]))
                         for _ in range(rng.choice([0, 1, 2, 3, 5, 11]))] for c in range(-20, 60)}
    conversations |= {100 + c: conversations[c] for c in range(30)}
    rows = [(c, turn or None, role or None, text or None, 1) for c, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "x", 1)],
                                  "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_nodes(table, ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_nodes(conversations)


def test_repeated_turns_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"),
            (2, 0, "user", "a"), (2, 0, "user", "b")]
    nodes = prefix_trie.prefix_nodes(spark.createDataFrame(rows, schema))
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in nodes.collect()} == {
        (1, d, 2) for d in range(4)}
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], schema)).count() == 0


def test_long_edges_are_found_in_few_steps():
    rng = random.Random(3)
    paths = [[0]]
    for _ in range(300):
        old = rng.choice(paths)
        paths.append(old[:rng.randint(1, len(old))] + [rng.random() for _ in range(rng.randint(0, 200))])
    # A list of random numbers that differ after the shared part serves as digests.
    trie = prefix_trie.Trie(paths[0], [0])
    ends = {}
    for path in paths:
        node = trie.insert(path, [0] * len(path), len(path) - 1)
        ends[tuple(path)] = node
    for path, node in ends.items():
        assert trie.insert(list(path), [0] * len(path), len(path) - 1) is node
    assert len(trie.nodes) <= 2 * len(ends)
