"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

from tidemark.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, keep):
    """Every score, from the formula."""
    counted = [(i, Counter(plain_terms(t))) for i, t in docs]
    n = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for doc, counts in counted:
            score = 0
            for t in plain_terms(text):
                if tf := counts[t]:
                    m = 75 + 25 * counts.total() * n // length
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                    score += w * (10**9 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, doc is None, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, _, doc) in
                 enumerate(sorted(scores)[:keep], 1)}
    return rows


def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(search, "SKETCHES", 16)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 10)
    rng = random.Random(11)
    # Made-up words, some of them frequent; capitals, digits and letters beyond ASCII.
    words = [rng.choice(["ab", "Cd", "é", "Ép", "9", "x_y", "日本"]) + str(i % 97) for i in range(400)]
    texts = [" ".join(rng.choices(words, k=min(int(rng.paretovariate(.7)), 4000))) for _ in range(500)]
    texts += [None, "", " .,;", texts[0], texts[0], "a-b\x00c", "word " * 300_000]
    docs = [*enumerate(texts), (None, texts[1]), (None, texts[2])]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(25)]
    items += [(98, None), (99, "nowhere"), (100, "word A b"), (None, texts[3][:200])]
    got = search.search(
        spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, text string, score string")
        .repartition(5),
        spark.createDataFrame([(*i, "old") for i in [*items, items[0]]],
                              "item_id long, text string, doc_id string"), keep=7)
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_search(docs, items, 7)


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    assert search.search(none, some).count() == 0
    assert search.search(some, none).count() == 0
    assert search.search(some, some).first()["rank"] == 1
