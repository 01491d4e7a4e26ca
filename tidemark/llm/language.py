"""Language identification with string kernels.

Two texts are as similar as the character n-grams they share: for each n, the number of
distinct n-grams in both, divided by the root of the product of their numbers; the blended
kernel adds up all n.  A few labelled texts serve as Nyström landmarks, and one ridge
regression per language is fitted on the similarities to them.  N-grams are hashed to a
fixed number of features, in which the kernel is an inner product; so landmarks and
regression weights multiply out to one matrix, and a batch of texts is scored by one matrix
product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.corpus import read
from tidemark.llm.shingles import groups_of

#: Longest n-gram and hashed features for each n.
LONGEST, FEATURES = 4, 1 << 14
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def presence(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Which hashed n-grams each text has, scaled to unit length for each n; and if it has a letter.

    Texts are lower-cased, and whatever isn't a letter counts as a space.
    """
    lower = [(t or "").lower() for t in texts]
    points = np.frombuffer(" ".join(["", *lower, ""]).encode("utf-32-le"), "<u4")
    owner = np.repeat(np.arange(len(texts) + 1), [1, *(len(t) + 1 for t in lower)])
    owner = np.append(np.maximum(owner - 1, 0), max(0, len(texts) - 1))[:len(points)]
    letter = letters()[points]
    points = np.where(letter, points, 32).astype(np.uint32)
    known = np.bincount(owner[letter], minlength=len(texts)) > 0
    found = np.zeros((len(texts), LONGEST, FEATURES), np.float32)
    code = np.zeros(len(points), np.uint32)
    for n in range(LONGEST):
        size = len(points) - n
        code = code[:size] * np.uint32(0x01000193) + points[n:]
        spot = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)
        whole = letter[:size] | letter[n:]
        found[owner[:size][whole], n, spot[whole]] = 1
    norm = np.sqrt(found.sum(axis=2, keepdims=True))
    return (found / np.maximum(norm, 1)).reshape(len(texts), -1), known


@dataclass
class Model:
    """Languages, and a weight per hashed n-gram and language."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Share of each language in the decision; and whether there is one to decide."""
        found, known = presence(texts)
        if not self.languages:
            return np.zeros((len(texts), 1)), np.zeros(len(texts), bool)
        raw = found @ self.weights
        share = np.exp(8 * (raw - raw.max(axis=1, keepdims=True)))
        return share / share.sum(axis=1, keepdims=True), known


def portions(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of at most 32 texts that hold about a million characters, or one longer text."""
    for begin, end in groups_of([t or "" for t in texts], 1 << 20):
        for at in range(begin, end, 32):
            yield at, min(at + 32, end)


def fit(texts: list[str], languages: list[str], landmarks: int = 192, ridge: float = 1e-3) -> Model:
    """Fit one regression per language on the similarities to evenly chosen landmarks."""
    names = sorted(set(languages))
    chosen = np.unique(np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int))
    marks, _ = presence([texts[i] for i in chosen])
    kernel = np.concatenate([presence(texts[a:b])[0] @ marks.T for a, b in portions(texts)]).astype(float)
    target = np.array([[name == own for name in names] for own in languages], float)
    between = (marks @ marks.T).astype(float)
    left = kernel.T @ kernel + ridge * len(texts) * between + 1e-6 * np.eye(len(chosen))
    return Model(names, (marks.T @ np.linalg.solve(left, kernel.T @ target)).astype(np.float32))


def train(docs: DataFrame, per_language: int = 200) -> Model:
    """Fit a model on at most ``per_language`` different labelled texts of each language.

    ``docs`` has text and lang.  The choice depends only on the texts, and copies of a text count
    once.  Texts without a letter and rows without a language are left out.  With none at all,
    the model knows no language.  ``docs`` is read twice, so that only hashes are shuffled.
    """
    known = (docs.where("lang IS NOT NULL").where(F.col("text").rlike(r"\p{L}"))
             .select("text", "lang", F.xxhash64("text").alias("_hash")))
    first = known.select("lang", "_hash").distinct()
    # Shares of each language are ranked before the whole, so no task gets a frequent one.
    for groups in (["lang", F.pmod("_hash", F.lit(64))], ["lang"]):
        order = Window.partitionBy(*groups).orderBy("_hash")
        first = first.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
    chosen = {(r["lang"], r["_hash"]): r["_n"] for r in first.collect()}
    found = known.where(F.col("_hash").isin([h for _, h in chosen])).distinct().collect()
    rows = sorted((r for r in found if (r["lang"], r["_hash"]) in chosen),
                  key=lambda r: (chosen[r["lang"], r["_hash"]], r["lang"], r["text"]))
    if not rows:
        return Model([], np.zeros((LONGEST * FEATURES, 0), np.float32))
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for the whole text.

    A null text or one without a letter is ``und`` with score 0, and so is every text if the
    model knows no language.  Other columns stay; columns with the new names are replaced.
    """
    rest = docs.drop("lang_pred", "score")
    schema = T.StructType([*rest.schema.fields, T.StructField("lang_pred", T.StringType(), False),
                           T.StructField("score", T.DoubleType(), False)])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts, best, score = batch.column(text).to_pylist(), [], []
            for begin, end in portions(texts):
                share, known = model.scores(texts[begin:end])
                best.append(np.where(known, share.argmax(axis=1), len(names) - 1))
                score.append(np.where(known, share.max(axis=1), 0.0))
            if texts:
                new = [pa.array(names[np.concatenate(best)], pa.string()),
                       pa.array(np.concatenate(score).astype(float))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=schema.names)

    return rest.mapInArrow(run, schema)


def held_out() -> Column:
    """A fixed quarter of the documents, by doc_id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learnt from those not held out."""
    docs = read(spark, base, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
