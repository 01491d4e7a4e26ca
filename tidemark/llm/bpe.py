"""Byte-pair encoding and decoding, merging many words at once with numpy.

White space never joins a token in this vocabulary, so a text is the sequence of
its white-space separated chunks.  Each worker keeps the ids of chunks it has met
and encodes the new ones of a batch together: the symbols of all their words lie
in one flat array, and every round merges the lowest-ranked pair of each word.
Ranks come from a binary search over the sorted keys of all known pairs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.corpus import read, slices, vocabulary_file

NO_PAIR = np.int64(1) << 40
#: Control characters that ``str.split`` takes for white space, though Unicode doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")
CHUNK = re.compile(r"[\S\x1c-\x1f]+")
#: Words, digits and signs of common Latin text; other chunks are split by the tokenizer itself.
LATIN = re.compile(r"^[!-~¡-¬®-ÿ]+$", re.MULTILINE)
PIECES = re.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]"
                    r"|[^\na-z0-9ªµºß-öø-ÿ²³¹¼-¾]+")
#: Stands between the ids of two chunks.  No id has a highest byte other than zero.
BETWEEN = b"\xff\xff\xff\xff"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordBpe:
    """A word-level BPE vocabulary with an end-of-word suffix, read from its JSON file."""

    def __init__(self, path: str, keep: int = 400_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, special = spec["model"], spec["added_tokens"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.library = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in special}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        size = 1 + max([*vocab.values(), *self.special.values()])
        names = np.full(size, "", dtype=object)
        for token, i in chain(vocab.items(), self.special.items()):
            names[i] = token
        self.tokens: list[str] = names.tolist()
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 20 | vocab[b] for a, b in pairs], np.int64)
        merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int64), merged[order]
        self.keep, self.known = keep, {}

    def look_up(self, ids: np.ndarray, word: np.ndarray, spots: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the pair that starts at each spot, and the token it merges to."""
        after = np.minimum(spots + 1, len(ids) - 1)
        key = np.where((word[spots] == word[after]) & (spots != after), ids[spots] << 20 | ids[after], -1)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR), self.merged[at]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, all words merged together round by round."""
        if not words:
            return []
        sizes = np.array([len(w) for w in words], np.int64)
        flat = np.frombuffer(b"".join(words), np.uint8)
        ids, word = self.inner[flat], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        ids[ends] = self.final[flat[ends]]
        done_ids, done_word = [], []
        rank, merged = self.look_up(ids, word, np.arange(len(ids)))
        while len(ids):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            over = best == NO_PAIR
            done_ids.append(ids[over])
            done_word.append(word[over])
            # Of overlapping equal pairs, as in "aaa", the leftmost merges first.
            spots = np.flatnonzero((rank == best) & ~over)
            if len(spots):
                first = np.append(True, np.diff(spots) > 1)
                run_start = np.maximum.accumulate(np.where(first, np.arange(len(spots)), 0))
                spots = spots[(np.arange(len(spots)) - run_start) % 2 == 0]
            ids[spots] = merged[spots]
            stay = ~over
            stay[spots + 1] = False
            changed = (np.cumsum(stay) - 1)[spots]
            ids, word, rank, merged = ids[stay], word[stay], rank[stay], merged[stay]
            # Only pairs with a merged symbol are new.
            changed = np.append(changed, np.maximum(changed - 1, 0))
            rank[changed], merged[changed] = self.look_up(ids, word, changed)
        ids, word = np.concatenate(done_ids), np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        data = ids[order].astype("<u4").tobytes()
        return [data[a:b] for a, b in zip([0, *ends], ends)]

    def pieces(self, chunk: str) -> list[str]:
        """The words of one chunk without special tokens, as their UTF-8 text."""
        text = self.library.normalizer.normalize_str(chunk)
        back = {s: b for b, s in enumerate(byte_symbols())} if not hasattr(self, "_back") else self._back
        self._back = back
        found = self.library.pre_tokenizer.pre_tokenize_str(text)
        return [bytes(back[c] for c in piece).decode("utf-8") for piece, _ in found]

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks that this worker hasn't met and keep their ids."""
        # Latin chunks are cut into words all at once, with line breaks between them.
        latin = [c for c in LATIN.findall("\n".join(chunks)) if "<|" not in c]
        others = list(chunks.difference(latin)) if len(latin) < len(chunks) else []
        flat = PIECES.findall("\n".join(latin).lower())
        for chunk in others:
            flat.append("\n")
            for part in filter(None, self.special_split.split(chunk)):
                flat += [part] if part in self.special else self.pieces(part)
        ids = {t: i.to_bytes(4, "little") for t, i in self.special.items()} | {"\n": BETWEEN}
        words = list(set(flat).difference(ids))
        ids.update(zip(words, self.merge([w.encode() for w in words])))
        coded = b"".join(map(ids.__getitem__, flat)).split(BETWEEN)
        self.known.update(zip(latin + others, coded[not latin:]))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers; null is empty."""
        split = [[] if not t else CHUNK.findall(t) if SEPARATORS.search(t) else t.split()
                 for t in texts]
        if len(self.known) > self.keep:
            self.known.clear()
        new = set(chain.from_iterable(split)).difference(self.known)
        if new:
            self.learn(new)
        get = self.known.__getitem__
        return [b"".join(map(get, chunks)) for chunks in split]

    def decode(self, ids: list[int]) -> str:
        """The tokens' own strings with spaces between; the vocabulary has no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


@cache
def vocabulary(path: str) -> WordBpe:
    """The vocabulary of ``path``, loaded once in each worker process."""
    return WordBpe(path)


def encode(docs: DataFrame, path: str, text: str = "text", decoded: bool = True) -> DataFrame:
    """Add ``ids`` (array of token ids) and, if asked, ``decoded`` (text made from the ids).

    The whole text is encoded.  A null or empty text has no ids and decodes to "".
    Other columns stay; columns already called ``ids`` or ``decoded`` are replaced.
    """
    rest = docs.drop("ids", *["decoded"] * decoded)
    fields = [T.StructField("ids", T.ArrayType(T.IntegerType(), False), False)]
    if decoded:
        fields.append(T.StructField("decoded", T.StringType(), False))
    schema = T.StructType([*rest.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in (part for whole in batches for part in slices(whole, 1000)):
            coded = bpe.encode(batch.column(text).to_pylist())
            ends = np.cumsum([0, *map(len, coded)]) // 4
            ids = np.frombuffer(b"".join(coded), "<i4")
            new = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))]
            if decoded:
                flat = ids.tolist()
                new.append(pa.array([bpe.decode(flat[a:b]) for a, b in zip(ends, ends[1:])],
                                    pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=schema.names)

    return rest.mapInArrow(run, schema)


def encoding_digests(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    done = encode(docs, vocabulary_file("word_bpe_49k.json"))
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(ids, 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
