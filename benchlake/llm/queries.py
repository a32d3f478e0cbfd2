"""The operators applied to the tables of a data folder.

Every function takes a session and the folder that holds `documents`, `labels`, `benchmark`,
`conversations` and `embeddings` as Parquet tables, works on the whole table and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlake.llm import alignment, decontamination, exact_copies, language_id, likelihood, nearest, packing, quality, repeats, simhash, toxicity
from benchlake.llm.labelled import labelled_sample
from benchlake.llm.text_bytes import send_texts_in_small_batches

TOXIC_AT, GOOD_AT = 0.5, 0.3
TOXICITY_SAMPLE, QUALITY_SAMPLE = 2000, 1000  # labelled documents of each class that are learned from


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    send_texts_in_small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The model of document toxicity, from labelled documents outside the held-out fifth."""
    return toxicity.train_toxicity(labelled_sample(docs, labels.where(_fold(5) != 0), "toxic", TOXICITY_SAMPLE))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are toxic, and in which sentences?"""
    docs = _table(spark, folder, "documents")
    model = toxicity_model(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC_AT).cast("int").alias("predicted"), "t.sentences")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good is each document's text?"""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality.train_quality(labelled_sample(docs, labels.where(_fold(5) != 0), "quality", QUALITY_SAMPLE))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_AT).cast("int"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Which language is each document in?"""
    docs = _table(spark, folder, "documents")
    model = language_id.train_languages(language_id.language_sample(docs.where(_fold(3) != 1)))
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language_id.language(F.col("text"), model).alias("l"))
    return scored.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain items of the benchmark?"""
    return decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, by their fingerprints?"""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which of them stays?"""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where does each piece of each document go in the training sequences of 1024 tokens?"""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer, capacity=1024, end_id=2)


def aligned_tokenizers(spark: SparkSession, folder: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How do the tokens of a byte-level and a piece tokenizer line up in each document?"""
    first = first or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    second = second or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.aligned_tokens(_table(spark, folder, "documents"), first, second)


def document_likelihood(spark: SparkSession, folder: str, pieces: str | None = None) -> DataFrame:
    """How probable is each document's text, given four fifths of the corpus?"""
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = likelihood.document_likelihoods(_table(spark, folder, "documents"), pieces, learn=_fold(5) != 1)
    return scored.withColumn("held_out", _fold(5) == 1)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which 20 vectors are nearest to every twentieth one?"""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that stand earlier in the corpus?"""
    cleaned = repeats.repeated_strings(_table(spark, folder, "documents"), length=100)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
