"""The jobs over whole corpus tables, against plain versions of what they report."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir
from tidemark.llm import (bpe, embedding_dedup, exact_dedup, language, masked_lm, minhash, packing,
                          token_counts, warc)

BASE = data_dir("sf0.001")


def table(name, columns):
    return duckdb.connect().execute(f"SELECT {columns} FROM read_parquet('{BASE}/{name}.parquet')").fetchall()


@pytest.fixture(scope="module")
def texts():
    return {doc: text or "" for doc, text in table("documents", "doc_id, text")}


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_counts_of_documents(spark, texts):
    tokens = library("byte_bpe_50k.json")
    want = {(d, len(t.encode()), n := len(tokens.encode(t, add_special_tokens=False)), n > 1024)
            for d, t in texts.items()}
    assert {tuple(r) for r in token_counts.document_token_counts(spark, BASE).collect()} == want


def test_encoding_and_packing_of_documents(spark, texts):
    tokens = library("word_bpe_49k.json")
    ids = {d: tokens.encode(t, add_special_tokens=False).ids for d, t in texts.items()}
    assert {tuple(r) for r in bpe.encoding_digests(spark, BASE).collect()} == {
        (d, len(i), sha(" ".join(map(str, i))), sha(tokens.decode(i, skip_special_tokens=False)))
        for d, i in ids.items()}
    places, pieces = defaultdict(list), set()
    for r in packing.packed_documents(spark, BASE).collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces.add((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]))
    assert pieces == {(d, k, k * 2048, len(cut), zlib.crc32(np.array(cut, "<u4").tobytes()))
                      for d, i in ids.items() for k in range(len(i) // 2048 + 1)
                      if (cut := [*i, 0][k * 2048:(k + 1) * 2048])}
    for held in places.values():
        ends = np.cumsum([0] + [length for _, length in sorted(held)])
        assert [at for at, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_exact_duplicates_of_documents(spark, texts):
    groups = defaultdict(list)
    for d, t in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", t)].append((-len(t), d))
    want = {(d, min(g)[1], len(g), d == min(g)[1], sha(t)) for t, g in groups.items() for _, d in g}
    assert {tuple(r)[:5] for r in exact_dedup.exact_duplicates(spark, BASE).collect()} == want


def components(ids, linked):
    """The smallest id that each reaches; ``linked`` tells whether two are linked."""
    low, todo = {}, sorted(ids)
    for first in todo:
        if first not in low:
            low[first], open_ = first, [first]
            while open_:
                one = open_.pop()
                for other in todo:
                    if other not in low and linked(one, other):
                        low[other] = first
                        open_.append(other)
    return low


def test_near_duplicates_of_documents(spark, texts):
    sets = {}
    for d, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[d] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    low = components(sets, lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    assert {tuple(r)[:4] for r in minhash.near_duplicate_documents(spark, BASE).collect()} == {
        (d, len(s), low[d], low[d] == d) for d, s in sets.items()}


def test_similar_embeddings(spark):
    rows = {r["vec_id"]: r for r in spark.read.parquet(f"{BASE}/embeddings.parquet").collect()}
    name = next(c for c, v in next(iter(rows.values())).asDict().items() if isinstance(v, list))
    unit = {}
    for i, r in rows.items():
        v = np.array(r[name] or [0.0], float)
        if r["label"] is not None and np.isfinite(v).all() and np.linalg.norm(v):
            unit[i] = v / np.linalg.norm(v)
    links = {(a, b) for a in unit for b in unit if a != b and rows[a]["label"] == rows[b]["label"]
             and unit[a] @ unit[b] >= 0.93}
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_embeddings(spark, BASE).collect()}
    assert set(got) == set(rows)
    wanted = {i: sum(a == i for a, _ in links) for i in rows}
    assert all(got[i]["n_links"] <= wanted[i] for i in rows)  # none below the limit
    assert sum(r["n_links"] for r in got.values()) >= 0.9 * len(links)


def test_archived_pages(spark):
    pages = {p: (html or "").encode() for p, html in table("pages", "page_id, html")}
    first = {}
    for p in sorted(pages):
        first.setdefault(pages[p], p)
    want = set()
    for p, data in pages.items():
        again = len(data) >= 100 and first[data] != p
        want.add((p, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                  first[data] if again else None))
    assert {tuple(r)[:5] for r in warc.archive_round_trip(spark, BASE).collect()} == want


def test_languages_and_scores_of_documents(spark, texts):
    languages = dict(table("documents", "doc_id, lang"))
    rows = language.document_languages(spark, BASE).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {
        d: zlib.crc32(str(d).encode()) % 4 == 2 for d in texts}
    known = [r for r in rows if r["held_out"] and languages[r["doc_id"]] and r["lang_pred"] != "und"]
    assert sum(r["lang_pred"] == languages[r["doc_id"]] for r in known) >= 0.9 * len(known) > 0
    scores = {r["doc_id"]: r for r in masked_lm.document_scores(spark, BASE).collect()}
    assert {d: r["n_words"] for d, r in scores.items()} == {
        d: len(re.findall(r"[^\x20\x09-\x0D]+", t)) for d, t in texts.items()}
    assert all(r["log_prob"] < 0 or not r["n_words"] for r in scores.values())


def test_pipeline_packs_what_the_stages_keep(spark, texts):
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, BASE).collect()}
    kept = {r["doc_id"] for r in exact_dedup.exact_duplicates(spark, BASE).where("kept").collect()}
    assert packed <= kept and len(packed) >= len(kept) // 2


def test_columns_with_the_names_of_places_are_replaced(spark):
    pieces = spark.createDataFrame([(5, "x", 1), (3, "y", 2)], "length long, offset string, sequence_id int")
    assert {(r["length"], r["offset"]) for r in packing.pack(pieces, 8).collect()} == {(5, 0), (3, 5)}


def test_long_texts_are_identified_alone():
    assert list(language.portions(["a" * 10] * 40 + ["b" * 3_000_000, None])) == [(0, 32), (32, 41), (41, 42)]
