"""From raw documents to packed training sequences.

Language identification drops texts without a language, exact and near duplicates are
reduced to one document each, and what is left is tokenized and packed.  Each stage is
written before the next reads it.

    run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, language, minhash, packing
from tidemark.llm.corpus import read, vocabulary_file
from tidemark.plans.common import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in the language where it is missing.

    If no document has a language to learn from, those without a letter go and missing
    languages stay missing.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The other columns travel in one, so that none is replaced by the prediction's.
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("_doc")
    found = language.identify(docs.select("text", others), model).where(
        F.col("lang_pred") != language.UNKNOWN)
    new = {"text": F.col("text"), "lang": F.coalesce("_doc.lang", "lang_pred")}
    return found.select(*((new[c] if c in new else F.col("_doc")[c]).alias(c)
                          for c in docs.columns))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of texts that are equal apart from white space, keep the longest."""
    marks = exact_dedup.mark_duplicates(docs).where("group_size > 1").select(
        F.struct("doc_id", "text_sha256").alias("_row"), "kept").distinct()
    keyed = docs.withColumn("_row", F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                                             exact_dedup.text_digest().alias("text_sha256")))
    # Rows that share the id as well as the text are left for the last step.
    return (keyed.join(materialize(marks), "_row", "left").where(F.coalesce("kept", F.lit(True)))
            .dropDuplicates(["_row"]).select(docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest doc_id."""
    dropped = materialize(minhash.near_duplicates(docs).where("NOT kept").select(
        F.struct("doc_id", "text_hash").alias("_row")))
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                   F.xxhash64("text").alias("text_hash"))
    return docs.withColumn("_row", row).join(dropped, "_row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below ``base``."""
    docs = read(spark, base, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base))
    return docs
