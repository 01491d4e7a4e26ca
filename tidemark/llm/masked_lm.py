"""Scoring documents with a masked language model: a small network that sees both sides.

Words that occur often have an id each.  They are chosen by their counts over all documents,
and there are more of them the larger the corpus is.  Any other word is predicted as a rare
word and then spelt: each of its bytes has a probability given the two before it.

For each position the network adds up the vectors of the two words before and the two after
it and predicts the id between them in three steps, each given the digits already known.  A
document's score is the sum of the log-probabilities of all its words, each given its
neighbours.

Every partition trains on all its documents, from the same start, and predicts each of their
words once.  Each row of the weights is then averaged over the partitions that changed it, by
how often they did.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.corpus import read
from tidemark.llm.shingles import BLANK, groups_of, word_hashes
from tidemark.plans.common import materialize

#: Words before and after a position that the network sees, its width, and digits of an id.
AROUND, WIDTH, DIGITS = 2, 32, 3
#: Words with an id of their own: this many times the root of the number of words.
OFTEN = 2
#: Positions in a batch and step size.
BATCH, RATE = 2048, 0.1
#: Rows in one piece of a model, partitions' models added up at once, and how often: three
#: rounds are enough for 16 million partitions.
PIECE, TOGETHER, ROUNDS = 512, 256, 3
#: Bytes as they are spelt: A-Z in lower case, and any white space as a blank.
SPELT = np.arange(256)
SPELT[ord("A"):ord("Z") + 1] += 32
SPELT[BLANK] = 32

Weights = dict[str, np.ndarray]


def spelling(texts: list[bytes], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the chosen words and the blank after them, with the two bytes before it.

    Returns an array of three columns, and where each word begins in it.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    word = ~BLANK[data]
    starts = np.flatnonzero(word[1:] & ~word[:-1])[chosen] + 1
    sizes = np.flatnonzero(word[:-1] & ~word[1:])[chosen] - starts + 2
    begins = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(starts - begins, sizes)
    spelt = SPELT[np.stack([data[at - 2], data[at - 1], data[at]], axis=1)]
    spelt[begins, 0] = 32
    return spelt, begins


@dataclass
class Vocabulary:
    """Words with an id, as sorted hashes, and the log-probabilities of bytes in spelt words."""

    hashes: np.ndarray
    ids: np.ndarray
    symbols: np.ndarray
    logs: np.ndarray

    @property
    def rare(self) -> int:
        """The id of all other words; the next one stands for what is outside a document."""
        return len(self.hashes)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        if not self.rare:
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), self.rare - 1)
        return np.where(self.hashes[at] == hashes, self.ids[at], self.rare)

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with ``AROUND`` edges between texts, where the words are, and text bounds."""
        hashes, bounds = word_hashes(texts)
        spots = np.arange(len(hashes)) + AROUND * np.repeat(
            np.arange(1, len(texts) + 1), np.diff(bounds))
        line = np.full(len(hashes) + AROUND * (len(texts) + 1), self.rare + 1)
        line[spots] = self.look_up(hashes)
        return line, spots, bounds

    def spell(self, texts: list[bytes], chosen: np.ndarray) -> np.ndarray:
        """Log-probability of the spelling of each chosen word."""
        if not len(chosen):
            return np.zeros(0)
        spelt, begins = spelling(texts, chosen)
        a, b, c = self.symbols[spelt].T
        return np.add.reduceat(self.logs[a, b, c], begins, dtype=float)


def bytes_of(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def learn_words(docs: DataFrame) -> Vocabulary:
    """Count all words; the most frequent get ids, and how words are spelt is learnt.

    A word counts towards spelling once for each batch it is in, so that the most frequent
    words, which are hardly ever spelt, don't outweigh the others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (bytes_of(batch) for batch in batches):
            for begin, end in groups_of(texts):
                some = texts[begin:end]
                words, first, times = np.unique(word_hashes(some)[0], return_index=True,
                                                return_counts=True)
                spelt, _ = spelling(some, first)
                codes, uses = np.unique(spelt @ [1 << 16, 1 << 8, 1], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(words) + len(codes)) < len(words)),
                     pa.array(np.concatenate([words.view(np.int64), codes])),
                     pa.array(np.concatenate([times, uses]))], names=["word", "code", "n"])

    found = materialize(docs.select("text").mapInArrow(run, "word boolean, code long, n long")
                        .groupBy("word", "code").agg(F.sum("n").alias("n")))
    words = found.where("word")
    sizes = sorted(words.groupBy("n").count().collect(), reverse=True)
    room, least = ceil(OFTEN * sqrt(sum(n * count for n, count in sizes))), 1
    for n, count in sizes:
        room -= count
        if room < 0:
            least = n + 1
            break
    often = words.where(F.col("n") >= least).select("n", "code").collect()
    codes = np.array([code for _, code in sorted(often, reverse=True)], np.int64).view(np.uint64)
    order = np.argsort(codes)

    spelt = np.array(found.where("NOT word").select("code", "n").collect(), np.int64).reshape(-1, 2)
    triples = np.stack([spelt[:, 0] >> 16, spelt[:, 0] >> 8 & 255, spelt[:, 0] & 255])
    known = np.union1d(triples, [32]).astype(int)
    symbols = np.zeros(256, np.int64)  # symbol 0 is any byte that no word has
    symbols[known] = np.arange(1, len(known) + 1)
    counts = np.zeros([len(known) + 1] * 3, np.float32)
    counts[tuple(symbols[triples])] = spelt[:, 1]
    pairs = counts.sum(axis=0)
    likely = (pairs + 1 / len(counts)) / (pairs.sum(axis=1, keepdims=True) + 1)
    logs = np.log((counts + likely) / (counts.sum(axis=2, keepdims=True) + 1))
    logs[:, :, 0] -= np.log(256)
    return Vocabulary(codes[order], order, symbols, logs)


def shapes(rare: int) -> dict[str, tuple[int, int]]:
    """Sizes of the weights for ids up to ``rare``, which have ``DIGITS`` digits."""
    side = 2
    while side ** DIGITS <= rare:
        side += 1
    found = {"near": (rare + 2, 2 * AROUND * WIDTH)}
    for k in range(DIGITS):
        found |= {f"given{k}": (side ** k, WIDTH), f"out{k}": (WIDTH, side),
                  f"bias{k}": (side ** k, side)}
    return found


def start(rare: int) -> Weights:
    """The weights that every partition starts from."""
    rng = np.random.default_rng(3)
    return {name: np.zeros(shape, np.float32) if "bias" in name
            else rng.normal(0, 0.1, shape).astype(np.float32)
            for name, shape in shapes(rare).items()}


def context(w: Weights, line: np.ndarray) -> np.ndarray:
    """Sum of the neighbours' vectors for each id of ``line`` but the outer ``AROUND``."""
    near, size = w["near"][line], len(line) - 2 * AROUND
    total = near[:size, :WIDTH].copy()
    for k, at in enumerate(others()[1:], 1):
        total += near[at:at + size, k * WIDTH:(k + 1) * WIDTH]
    return total


def others() -> list[int]:
    """Places in a window of 2 * AROUND + 1 words, without the one in the middle."""
    return [at for at in range(2 * AROUND + 1) if at != AROUND]


def forward(w: Weights, total: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each digit: the digits before it, itself, the hidden layer and all probabilities."""
    side = w["bias0"].shape[1]
    for k in range(DIGITS):
        known = ids // side ** (DIGITS - k)
        hidden = np.tanh(total + w[f"given{k}"][known])
        x = hidden @ w[f"out{k}"]
        x += w[f"bias{k}"][known]
        np.exp(np.clip(x, -60, 60, out=x), out=x)
        x /= x @ np.ones((side, 1), np.float32)
        yield known, ids // side ** (DIGITS - 1 - k) % side, hidden, x


def log_probs(w: Weights, total: np.ndarray, ids: np.ndarray) -> np.ndarray:
    row, found = np.arange(len(ids)), np.ones(len(ids))
    for _, digit, _, p in forward(w, total, ids):
        found *= p[row, digit]
    return np.log(found + 1e-200)


class Trainer:
    """Adagrad steps on batches of positions."""

    def __init__(self, rare: int) -> None:
        self.weights = start(rare)
        self.squares = {k: np.full(w.shape, 1e-2, np.float32) for k, w in self.weights.items()}
        self.seen = {k: np.zeros(len(w)) for k, w in self.weights.items()}

    def change(self, name: str, gradient: np.ndarray, rows: np.ndarray) -> None:
        """Add up the gradients of equal rows, which lie together, and move those rows."""
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        sizes = np.diff(np.append(first, len(rows)))
        at, total = rows[first], gradient[first]
        repeated = np.flatnonzero(sizes > 1)
        if len(repeated):  # summing is slow, and most rows are alone
            several = np.repeat(sizes > 1, sizes)
            total[repeated] = np.add.reduceat(gradient[several], np.cumsum(sizes[repeated]) - sizes[repeated])
        self.seen[name][at] += sizes
        self.move(name, total, at)

    def move(self, name: str, gradient: np.ndarray, at: np.ndarray | slice) -> None:
        squares = gradient * gradient
        squares += self.squares[name][at]
        self.squares[name][at] = squares
        np.sqrt(squares, out=squares)
        np.divide(gradient, squares, out=squares)
        squares *= RATE
        self.weights[name][at] -= squares

    def study(self, line: np.ndarray, spots: np.ndarray) -> None:
        """Learn from every word, in batches."""
        for at in range(0, len(spots), BATCH):
            some = spots[at:at + BATCH]
            low = some[0] - AROUND
            self.learn(line[low:some[-1] + AROUND + 1], some - low)

    def learn(self, line: np.ndarray, spots: np.ndarray) -> None:
        """Predict the words at ``spots`` of ``line`` from their neighbours."""
        ids = line[spots]
        order = np.argsort(ids, kind="stable")
        ids, spots = ids[order], spots[order] - AROUND
        total, row = context(self.weights, line)[spots], np.arange(len(ids))
        back = np.zeros_like(total)
        for k, (known, digit, hidden, p) in enumerate(forward(self.weights, total, ids)):
            p[row, digit] -= 1
            to_hidden = p @ self.weights[f"out{k}"].T * (1 - hidden ** 2)
            back += to_hidden
            self.seen[f"out{k}"] += len(ids)
            self.move(f"out{k}", hidden.T @ p, slice(None))
            self.change(f"bias{k}", p, known)
            self.change(f"given{k}", to_hidden, known)
        near = np.zeros((len(line), 2 * AROUND * WIDTH), np.float32)
        order = np.argsort(line, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        for k, at in enumerate(others()):
            near[place[spots + at], k * WIDTH:(k + 1) * WIDTH] = back
        self.change("near", near, line[order])

    def pieces(self) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """The rows that were changed, by piece: their numbers, how often, and the weights."""
        piece = 0
        for name, weights in self.weights.items():
            for at in range(0, len(weights), PIECE):
                rows = at + np.flatnonzero(self.seen[name][at:at + PIECE])
                if len(rows):
                    yield (piece, rows.tobytes(), self.seen[name][rows].tobytes(),
                           weights[rows].tobytes())
                piece += 1


FIELDS = "piece int, model long, rows binary, seen binary, weights binary"


def batch_of(pieces: list[tuple[int, bytes, bytes, bytes]], model: int) -> pa.RecordBatch:
    piece, *parts = zip(*pieces)
    return pa.RecordBatch.from_arrays(
        [pa.array(piece, pa.int32()), pa.array([model] * len(piece), pa.int64()),
         *(pa.array(part, pa.binary()) for part in parts)],
        names=["piece", "model", "rows", "seen", "weights"])


def add_up(table: pa.Table) -> pa.Table:
    """Mean of one piece of several models, each row weighted by how often it was changed."""
    rows, seen, weights = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in
                           (("rows", np.int64), ("seen", float), ("weights", np.float32)))
    order = np.argsort(rows, kind="stable")
    rows, seen, weights = rows[order], seen[order], weights.reshape(len(rows), -1)[order]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    total = np.add.reduceat(seen, first)
    mean = np.add.reduceat(weights * seen[:, None], first) / total[:, None]
    one = (table["piece"][0].as_py(), rows[first].tobytes(), total.tobytes(),
           mean.astype(np.float32).tobytes())
    return pa.Table.from_batches([batch_of([one], table["model"][0].as_py() // TOGETHER)])


@dataclass
class Model:
    vocabulary: Vocabulary
    weights: Weights


def train(docs: DataFrame) -> Model:
    """Learn the words of all documents, then average the models that the partitions train."""
    vocabulary = learn_words(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        trainer = Trainer(shared.value.rare)
        for texts in (bytes_of(batch) for batch in batches):
            for begin, end in groups_of(texts):
                trainer.study(*shared.value.read(texts[begin:end])[:2])
        if pieces := list(trainer.pieces()):
            yield batch_of(pieces, TaskContext.get().partitionId())

    models = docs.select("text").mapInArrow(run, FIELDS)
    for _ in range(ROUNDS):
        models = models.groupBy("piece", F.floor(F.col("model") / TOGETHER).alias("of")
                                ).applyInArrow(add_up, FIELDS)
    weights = start(vocabulary.rare)
    tables = [w for w in weights.values() for _ in range(0, len(w), PIECE)]
    for p in models.collect():  # one model, whose size follows that of the vocabulary
        table = tables[p["piece"]]
        table[np.frombuffer(p["rows"], np.int64)] = np.frombuffer(
            p["weights"], np.float32).reshape(-1, table.shape[1])
    return Model(vocabulary, weights)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``n_words``, ``log_prob`` (sum over all words) and ``mean_log_prob``.

    A text without words, or null, has 0 words, log_prob 0 and a null mean.  Other columns
    stay; columns with the new names are replaced.
    """
    rest = docs.drop("n_words", "log_prob", "mean_log_prob")
    schema = T.StructType([*rest.schema.fields, T.StructField("n_words", T.LongType(), False),
                           T.StructField("log_prob", T.DoubleType(), False),
                           T.StructField("mean_log_prob", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, w = shared.value.vocabulary, shared.value.weights
        for batch in batches:
            texts = bytes_of(batch)
            for begin, end in groups_of(texts):
                line, spots, bounds = words.read(texts[begin:end])
                logs = np.zeros(len(spots) + 1)
                for at in range(0, len(spots), BATCH):
                    some = spots[at:at + BATCH]
                    low = some[0] - AROUND
                    total = context(w, line[low:some[-1] + AROUND + 1])[some - some[0]]
                    logs[at + 1:at + 1 + len(some)] = log_probs(w, total, line[some])
                rare = np.flatnonzero(line[spots] == words.rare)
                logs[rare + 1] += words.spell(texts[begin:end], rare)
                sums, counts = np.diff(np.cumsum(logs)[bounds]), np.diff(bounds)
                mean = pa.array(sums / np.maximum(counts, 1), mask=counts == 0)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(begin, end - begin).columns, pa.array(counts, pa.int64()),
                     pa.array(sums), mean], names=schema.names)

    return rest.mapInArrow(run, schema)


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model trained on all of them."""
    docs = read(spark, base, "documents")
    return score(docs.select("doc_id", "text"), train(docs)).drop("text")
