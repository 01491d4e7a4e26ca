"""Token counts of whole texts by a two-tier table of pre-token lengths, without a shuffle.

A pre-token here is a word with the white space before it: byte-level BPE never
merges across its edges, so a text has as many tokens as its pre-tokens have
together.  The first tier is a compact broadcast table with the lengths of
frequent pre-tokens, taken from the vocabulary itself, whose early entries are the
most frequent strings and whose size bounds the table.  Everything else is encoded
once per worker and kept in that worker's cache, which is emptied when it is full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.corpus import read, slices, vocabulary_file

#: White space with the word after it, or white space at the end.
WITH_SPACE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Runs of white space and rare white space: such texts are cut by ``WITH_SPACE``.
UNEVEN = re.compile(r"\s\s|[^\S \n]|\s\Z")
#: A word and the punctuation behind it, which are always separate tokens.
WORD_AND_SIGNS = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]+)")


@cache
def library(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def lengths(path: str, words: list[str]) -> list[int]:
    """Number of tokens the library gives each string."""
    return [len(e) for e in library(path).encode_batch(words, add_special_tokens=False)]


def frequent_lengths(path: str, size: int = 40_000) -> dict[str, int]:
    """Lengths of the first ``size`` vocabulary entries that are a space and a word."""
    vocab = library(path).get_vocab()
    words = [" " + t[1:] for t in sorted(vocab, key=vocab.get)[:size]
             if t[0] == "Ġ" and t[1:].isascii() and t[1:].isalpha()]
    return dict(zip(words, lengths(path, words)))


class Counter:
    """Counts tokens in one worker: the shared table first, then what the worker has met."""

    def __init__(self, path: str, frequent: dict[str, int], keep: int = 500_000):
        self.path, self.frequent, self.keep = path, frequent, keep
        self.known = dict(frequent)

    def learn(self, words: set[str]) -> None:
        """Encode pre-tokens not met before; words with punctuation are taken apart first."""
        apart = {w: m.groups() for w in words if (m := WORD_AND_SIGNS.fullmatch(w))}
        new = words.difference(apart)
        for space, word, signs in apart.values():
            new.update(x for x in (space + word, signs) if x not in self.known)
        todo = list(new)
        self.known.update(zip(todo, lengths(self.path, todo)))
        for whole, (space, word, signs) in apart.items():
            self.known[whole] = self.known[space + word] + self.known[signs]

    def count(self, texts: list[str | None]) -> list[int]:
        split = []
        for t in texts:
            if not t:
                split.append([])
            elif UNEVEN.search(t):
                split.append(WITH_SPACE.findall(t))
            else:  # the same cut, faster: one space or newline stands before each word
                split.append(t.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
                             if "\0" not in t else WITH_SPACE.findall(t))
        if len(self.known) > self.keep:
            self.known = dict(self.frequent)
        new = set(chain.from_iterable(split)).difference(self.known)
        if new:
            self.learn(new)
        get = self.known.__getitem__
        return [sum(map(get, words)) for words in split]


_counters: dict[str, Counter] = {}


def count_tokens(docs: DataFrame, path: str, text: str = "text",
                 name: str = "n_tokens") -> DataFrame:
    """Add column ``name``: the tokens of the whole text, as the tokenizers library counts them.

    A null or empty text has 0 tokens.  Other columns stay; one called ``name`` is replaced.
    """
    rest = docs.drop(name) if name != text else docs
    schema = T.StructType([*rest.schema.fields, T.StructField(name, T.LongType(), False)])
    table = docs.sparkSession.sparkContext.broadcast(frequent_lengths(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _counters:
            _counters[path] = Counter(path, table.value)
        for batch in (part for whole in batches for part in slices(whole, 2000)):
            counts = _counters[path].count(batch.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())],
                                             names=schema.names)

    return rest.mapInArrow(run, schema)


def document_token_counts(spark: SparkSession, base: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    sized = count_tokens(docs, vocabulary_file("byte_bpe_50k.json"))
    return sized.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                        .alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit)
                        .alias("over_limit"))
