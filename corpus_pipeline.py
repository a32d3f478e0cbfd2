"""From raw documents to packed training sequences, in stages that each keep or mend documents.

Each stage takes the session, the documents that the stage before has left, and the folder with the
other tables (`labels`, `benchmark`). All but the last return documents with the columns they came with.
Rows that repeat an id count as one document and share its fate; each row without an id is a document of
its own, after all others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benchlake.llm import decontamination, packing, queries, repeats, simhash, toxicity
from benchlake.llm.text_bytes import send_texts_in_small_batches
from benchlake.workspace import run_folder


def _stored(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared folder, whose size the planner then knows."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key that is never null, and the name of its column, which is new to them.

    The key is the id, or a number above all ids for each row without one.
    """
    key = "_" * max(map(len, docs.columns)) + "_key"
    bare = docs.where("doc_id is null")
    if bare.isEmpty():
        return docs.withColumn(key, F.col("doc_id")), key
    # Stored, as the numbers could be others when they are worked out again.
    number = (F.lit(str(2**63)).cast("decimal(20,0)") + F.monotonically_increasing_id()).cast("decimal(20,0)")
    numbered = _stored(bare.withColumn(key, number), "without-id")
    return docs.where("doc_id is not null").withColumn(key, F.col("doc_id").cast("decimal(20,0)")).unionByName(numbered), key


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which no sentence is likely to offend."""
    send_texts_in_small_batches(spark)
    model = queries.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < queries.TOXIC_AT)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    send_texts_in_small_batches(spark)
    keyed, key = _keyed(docs)
    groups = simhash.simhash_groups(keyed, shingle=3, max_bits=2, id_col=key)
    copies = _stored(groups.where(F.col("component_id") != F.col(key)).select(key).distinct(), "near-copies")
    return keyed.join(copies, key, "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand earlier in the corpus; every document stays."""
    send_texts_in_small_batches(spark)
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cleaned = repeats.repeated_strings(docs, length=100, as_text=True, others=others)
    changed = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": F.length("kept").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return cleaned.select(*((changed[c] if c in changed else F.col("others")[c]).alias(c) for c in docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no item of the benchmark."""
    send_texts_in_small_batches(spark)
    keyed, key = _keyed(docs)
    leaks = decontamination.contained_items(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col=key)
    return keyed.join(_stored(leaks.select(key).distinct(), "leaks"), key, "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents' tokens into sequences of 1024."""
    send_texts_in_small_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is a table in the shared folder."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
