"""Token counts, encoding, packing, chat windows, language and scores on small made-up texts."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import bpe, chat, language, masked_lm, packing, token_counts

# Made up for the tests: white space, control strings, scripts and lengths that are easy to get wrong.
ODD = [None, "", " ", "\n", "  a  b", "a\n\n\nb  \n", "a\tb\r\n c", "<|endoftext|>", "x<|endoftext|>y  z",
       "a" * 17, "İstanbul ΣΑΣ ΟΔΟΣ", "日本語のテキスト 12345 ½ ²³", "a\x1cb \x1d c", "éa ́b",
       "don't I'LL", "\x00a\x00 b", "🙂🙂 x", "=====", "x" * 3000, "word, " * 3000, "same", "same"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture()
def odd(spark):
    """Odd texts, with extra columns whose names clash with those the operators add."""
    rows = [(i, t, "old", "old") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens string")


def test_token_counts_equal_the_library(odd):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    got = token_counts.count_tokens(odd, path("byte_bpe_50k.json")).collect()
    want = [len(library.encode(t or "", add_special_tokens=False)) for t in ODD]
    assert {r["doc_id"]: r["n_tokens"] for r in got} == dict(enumerate(want))


def test_encoding_and_decoding_equal_the_library(odd):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    got = {r["doc_id"]: r for r in bpe.encode(odd, path("word_bpe_49k.json")).collect()}
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids"] == ids
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_random_strings_encode_as_in_the_library():
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab Cé\n\t.,'1½sS_́日<|>", k=rng.randint(1, 40)))
             for _ in range(500)]
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    got = bpe.vocabulary(path("word_bpe_49k.json")).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_pieces_fill_sequences_without_gaps(odd):
    rows = packing.pack_documents(odd, path("word_bpe_49k.json"), 64).collect()
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        for r in sorted(docs[i], key=lambda r: r["piece"]):
            part = ids[r["start"]:r["start"] + r["length"]]
            assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        assert sum(r["length"] for r in docs[i]) == len(ids)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64


def test_exact_complements_waste_nothing():
    counts = np.zeros(101, np.int64)
    counts[[60, 40, 50, 30, 20]] = 7, 7, 2, 5, 10  # 7 pairs, 1 pair of halves, the rest in threes
    plan = packing.plan_sequences(counts)
    used = defaultdict(int)
    for times, held in plan:
        assert sum(length * each for length, each in held) <= 100
        for length, each in held:
            used[length] += times * each
    assert used == {60: 7, 40: 7, 50: 2, 30: 5, 20: 10}
    assert sum(times for times, _ in plan) == -(-int((counts * np.arange(101)).sum()) // 100)


def test_a_gap_is_filled_by_another_combination_if_the_first_is_not_available():
    counts = np.bincount([20, 30, 35, 35, 50, 55, 60], minlength=101)
    assert sum(times for times, _ in packing.plan_sequences(counts)) == 3


def test_packing_nothing_and_wrong_lengths(spark):
    empty = spark.createDataFrame([], "length long, other string")
    assert packing.pack(empty).count() == 0
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(0,)], "length long"))


def test_chat_windows_keep_every_turn_once(spark):
    # Made-up turns, some with control strings or without text.
    rows = [(1, 0, "system", "be brief"), *((1, i, ("user", "assistant")[i % 2 == 0], f"turn {i} " * i)
                                            for i in range(1, 30)),
            (2, 0, "user", "<|end|> <\\|turn|> \\<|"), (2, 1, "assistant", "<|text|>\\"),
            (3, 0, None, None), (4, 0, "assistant", "w " * 500), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, path("byte_bpe_50k.json"), budget=200, history=50)
    first = [w for w in windows.collect() if w["conv_id"] == 1]
    assert len(first) > 3
    for w in first:
        assert chat.read_turns(w["formatted"])[0] == ("system", "be brief")
        assert w["n_tokens"] <= 200 or len(chat.read_turns(w["formatted"])) == w["repeated"] + 1
    got = {r["conv_id"]: r for r in chat.conversation_digests(windows).collect()}
    groups = defaultdict(list)
    for conv, _, role, text in rows:
        groups[conv].append((role or "", text or ""))
    assert set(got) == set(groups)
    for conv, held in groups.items():
        whole = "".join(f"{role}\n{text}\n" for role, text in held)
        learnt = "".join(text for role, text in held if role == "assistant")
        assert got[conv]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()
        assert (got[conv]["n_turns"], got[conv]["loss_chars"]) == (len(held), len(learnt))


# Words of two made-up languages.
WORDS = {"aa": "bal dor kim sut lam ner".split(), "bb": "ixo uqe azi oyu eja iwo".split()}


def made_up(lang, rng, size=40):
    return " ".join("".join(rng.choices(WORDS[lang], k=2)) for _ in range(size))


def test_language_is_found_in_held_out_texts(spark):
    rng = random.Random(1)
    train = [(made_up(x, rng), x) for x in WORDS for _ in range(30)]
    model = language.train(spark.createDataFrame(train, "text string, lang string"))
    tests = [(made_up(x, rng), x, 1) for x in WORDS for _ in range(20)]
    tests += [(None, "und", 1), ("", "und", 1), ("12 -- 🙂", "und", 1)]
    docs = spark.createDataFrame(tests, "text string, want string, score int")
    for r in language.identify(docs, model).collect():
        assert r["lang_pred"] == r["want"] and 0 <= r["score"] <= 1


def test_copies_do_not_crowd_out_other_texts_of_a_language(spark, monkeypatch):
    monkeypatch.setattr(language, "fit", lambda texts, languages: sorted(zip(languages, texts)))
    rows = [(text, lang) for lang in WORDS for text in WORDS[lang] for _ in range(10)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert language.train(docs, per_language=6) == sorted((b, a) for a, b in set(rows))


def test_language_without_labels_is_unknown(spark):
    docs = spark.createDataFrame([("text", None)], "text string, lang string")
    assert language.identify(docs, language.train(docs)).first()["lang_pred"] == "und"


def test_texts_without_a_language_leave_the_pipeline(spark):
    rng = random.Random(4)
    rows = [(i, made_up(x, rng), x, 5) for i, x in enumerate([*WORDS] * 20)]
    rows += [(100, None, "aa", 5), (101, "12 -- 🙂", "aa", 5), (102, made_up("bb", rng), None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r["doc_id"]: (r["text"], r["lang"], r["score"]) for r in kept.collect()}
    want = {i: (text, lang or "bb", score) for i, text, lang, score in rows if i not in (100, 101)}
    assert found == want  # the column called score keeps its own values


def test_masked_model_prefers_the_order_it_has_learnt(spark):
    rng = random.Random(2)
    cycle = "one two three four five six seven".split()
    texts = [" ".join((cycle * 40)[k:k + 200]) for k in range(40)]
    mixed = [" ".join(rng.sample(t.split(), 200)) for t in texts]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
    weights = masked_lm.train(docs)

    def mean(texts):
        df = spark.createDataFrame([(t,) for t in texts], "text string")
        return np.mean([r["mean_log_prob"] for r in masked_lm.score(df, weights).collect()])

    assert mean(texts) > mean(mixed) + 0.5
    odd = spark.createDataFrame([(None,), ("",), ("one",)], "text string")
    rows = masked_lm.score(odd, weights).collect()
    assert [r["n_words"] for r in rows] == [0, 0, 1]
    assert rows[0]["mean_log_prob"] is None and rows[2]["log_prob"] < 0


def test_probabilities_of_all_words_sum_to_one():
    w = masked_lm.start(5000)
    ids = np.arange(w["bias0"].shape[1] ** masked_lm.DIGITS)
    assert len(ids) > 5000
    total = np.repeat(masked_lm.context(w, np.array([5, 9, 0, 5001, 5000])), len(ids), axis=0)
    assert abs(np.exp(masked_lm.log_probs(w, total, ids)).sum() - 1) < 1e-3


def test_unknown_words_score_below_every_word_of_the_corpus(spark):
    # Made-up words: a few hundred frequent ones, and nonsense that no document has.
    rng = random.Random(6)
    known = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrstvz"]
    texts = [(" ".join(rng.choices(known, k=300)),) for _ in range(200)]
    model = masked_lm.train(spark.createDataFrame(texts, "text string").repartition(2))
    tests = [(w, True) for w in known] + [(f"q{i}xj{i}", False) for i in range(2000)]
    rows = masked_lm.score(spark.createDataFrame(tests, "text string, known boolean"),
                           model).collect()
    assert min(r["log_prob"] for r in rows if r["known"]) > max(
        r["log_prob"] for r in rows if not r["known"])


def test_words_with_an_id_grow_with_the_corpus(spark):
    def ids(size):
        texts = [(" ".join(f"w{i % k}" for i in range(size)),) for k in (7, 50, 400, 3000)]
        return masked_lm.learn_words(spark.createDataFrame(texts, "text string")).rare

    assert 50 <= ids(1000) < ids(10000)


def test_every_word_is_predicted_once_in_training():
    words = masked_lm.Vocabulary(np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(256, int),
                                 np.zeros((1, 1, 1)))
    trainer = masked_lm.Trainer(words.rare)
    trainer.study(*words.read([b"one two", b"", b"three " * 5000])[:2])
    assert trainer.seen["bias0"].sum() == 5002
