"""Exact and near duplicates, components and archives against brute force."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import buckets, embedding_dedup, exact_dedup, lattice, minhash, warc
from tidemark.llm.components import components


def smallest(nodes, links):
    """The smallest node that each node reaches."""
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links += [(i, i + 1) for i in range(1000, 1200)] + [(5000, i) for i in range(5001, 5100)]
    got = {r["node"]: r["component"] for r in
           components(spark.createDataFrame(links, "a long, b long").repartition(6)).collect()}
    want = smallest({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n != c}


# Made-up texts that are equal without white space, or empty in several ways.
TEXTS = [(0, "a b"), (1, "ab"), (2, "a\tb "), (3, None), (4, ""), (5, " \n"), (6, "A b"), (7, "a b"),
         (8, "x"), (9, "ab"), (9, "ab"), (None, "ab"), (10, "long " * 5000), (11, "long" * 5000)]


def test_exact_duplicates_keep_the_longest(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    rows = exact_dedup.mark_duplicates(docs).collect()
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in rows}
    assert len(rows) == len(TEXTS)
    assert got[0] == (2, 6, False)
    assert got[2][0] == 2 and got[2][2] and got[5] == (5, 3, True) and got[3] == (5, 3, False)
    assert got[6] == (6, 1, True) and got[7] == (7, 1, True) and got[10] == (10, 2, True)
    assert {r["text_sha256"] for r in rows if r["doc_id"] in (3, 4, 5)} == {
        hashlib.sha256(b"").hexdigest()}


def test_filters_merge_without_loss(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "RANGE", 50)
    rng = random.Random(4)
    values = [rng.randrange(-2**63, 2**63) for _ in range(400)]
    twice = set(rng.sample(values, 100))
    df = spark.createDataFrame([(v,) for v in values + list(twice)], "p long").repartition(5)
    got = [r["p"] for r in exact_dedup.repeated_fingerprints(df, "p").collect()]
    assert sorted(got) == sorted(twice)


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("settled", [0, 230])
def test_members_of_a_large_bucket_meet_once(spark, monkeypatch, settled):
    monkeypatch.setattr(buckets, "BLOCK", 40)
    size = 300
    members = spark.range(size).selectExpr("7L AS bucket", f"{size} AS size", "id AS key",
                                           f"id < {settled} AS settled", f"{settled} AS settled_size")
    rows = buckets.spread(members).orderBy("place").toPandas()
    key, met = rows["key"].to_numpy(), []
    for left, right in buckets.meetings(*(rows[c].to_numpy() for c in ("place", "own", "within"))):
        met += [tuple(sorted(p)) for p in zip(key[left].tolist(), key[right].tolist())]
    assert sorted(met) == [p for p in combinations(range(size), 2) if p[1] >= settled]
    assert rows.groupby("place").size().max() < 4 * buckets.BLOCK


def test_rows_grow_with_the_members_of_a_bucket(spark):
    def rows(size):
        members = spark.range(size).selectExpr("7L AS bucket", f"{size} AS size", "id AS key")
        some = members.selectExpr("*", "key >= 200 AS settled",
                                  f"{size - 200} AS settled_size")
        return buckets.sample_meetings(members, 0).count(), buckets.spread(some).count()

    assert rows(20_000)[0] == 20_000 and rows(80_000)[0] == 80_000
    assert rows(20_000)[1] < 1.1 * 20_000 and rows(80_000)[1] < 1.1 * 80_000


@pytest.mark.parametrize("block", [3, buckets.BLOCK])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(buckets, "BLOCK", block)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(2000)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(30, 200))
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "one two", "ONE  two", "two one", "a b c d e", texts[0], texts[0].upper()]
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = minhash.near_duplicates(docs).collect()
    low = smallest(range(len(texts)), links)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        (i, len(s), low[i], low[i] == i) for i, s in enumerate(sets)}
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_lattice_points_are_the_nearest():
    x = np.random.default_rng(1).normal(size=(200, 8)) * 2
    point = lattice.nearest(x)
    off = ((x - point) ** 2).sum(axis=1)
    assert off.max() <= 1 + 1e-9  # the covering radius
    assert (((x[:, None] - point[:, None] - lattice.ROOTS) ** 2).sum(axis=2) >= off[:, None] - 1e-9).all()


@pytest.mark.parametrize("block", [3, buckets.BLOCK])
def test_similar_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(buckets, "BLOCK", block)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 32))
    vectors = np.concatenate([base, base[:20] + 0.2 * rng.normal(size=(20, 32)), 3 * base[:5], base[:5]])
    rows = [(i, v.tolist(), i % 40 % 2) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 0), (n + 1, [0.0] * 32, 0), (n + 2, [None, 1.0], 0), (n + 3, [float("nan")], 0),
             (n + 4, base[0].tolist(), None), (n + 5, [], 0)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(i, j) for i, j in combinations(range(n), 2)
             if rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= 0.93]
    low = smallest(range(len(rows)), links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {(r["vec_id"], r["n_links"], r["component_id"], r["kept"])
           for r in embedding_dedup.near_duplicates(df).collect()}
    want = {(i, sum(i in link for link in links), low[i], low[i] == i) for i in range(len(rows))}
    assert len(got & want) >= 0.95 * len(want) and len(links) > 20


def test_archive_records_read_back(spark, scratch):
    long = "<p>é</p>" * 50
    pages = [(1, "http://a.example/", long), (2, "http://b.example/\r\nX: y", long), (3, None, "short"),
             (4, "http://c.example/", "short"), (5, "u", None), (6, "u", "\r\n\r\nWARC/1.1\r\n" * 20), (7, "u", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    index = warc.write(df, f"{scratch}/warc")
    got = {r["page_id"]: r for r in warc.read_records(index, f"{scratch}/warc").collect()}
    assert {p: (r["record_type"], r["refers_to"]) for p, r in got.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None),
        5: ("response", None), 6: ("response", None), 7: ("revisit", 1)}
    for page, _, html in pages:
        if got[page]["record_type"] == "response":
            assert bytes(got[page]["payload"]).decode() == (html or "")
    some = warc.read_records(index.where("page_id IN (3, 6)"), f"{scratch}/warc")
    assert sorted(r["page_id"] for r in some.collect()) == [3, 6]


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    rows = [(1, "the first text has a few words more than five", "en", "s"),
            (2, "the first text has a few words  more than five", "en", "s"), (3, None, "en", "s"),
            (4, "12 34", None, "s"), (5, "another clean text that nothing else is like", None, "s"),
            (6, "The first text has a few words more than five", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, ""))
        assert docs.columns == columns
        kept.append(sorted(r["doc_id"] for r in docs.collect()))
    assert kept == [[1, 2, 5, 6], [2, 5, 6], [2, 5]]
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() == 2
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_many_pairs_are_compared_like_single_ones(monkeypatch):
    monkeypatch.setattr(minhash, "PAIRS", 50)
    monkeypatch.setattr(minhash, "AT_ONCE", 100)
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 40, rng.integers(1, 60)).astype(np.uint64)).tobytes()
            for _ in range(60)]
    left, right = np.triu_indices(60, 1)
    # Every pair comes twice, the second time the other way round.
    pairs = [(left, right, None), (right, left, None)]
    once = [np.concatenate(c) for c in zip(*minhash.each_once(iter(pairs), np.arange(60)))]
    assert sorted(zip(*(c.tolist() for c in once))) == list(zip(left.tolist(), right.tolist()))
    want = [minhash.similar(sets[a], sets[b]) for a, b in zip(*once)]
    assert 0 < sum(want) < len(want)
    assert minhash.FullSets(sets).similar(*once).tolist() == want
