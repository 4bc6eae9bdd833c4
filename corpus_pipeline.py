"""Preparing a text corpus for training, stage by stage.

Each stage takes (spark, docs, folder), works on all documents its predecessor
kept and returns the documents it keeps; the last returns training sequences.
``folder`` holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import decontaminate, packing, queries, secrets, simhash
from shopflow.session import new_work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= 0.3)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ``rejected`` (doc_id, text_hash): another text with the same doc_id stays."""
    id_name, hash_name = (max(docs.columns, key=len) + end for end in ("_id", "_hash"))  # longer than any name in docs
    gone = rejected.select(F.col("doc_id").alias(id_name), F.col("text_hash").alias(hash_name)).distinct()
    same = docs["doc_id"].eqNullSafe(F.col(id_name)) & (F.xxhash64(docs["text"]) == F.col(hash_name))
    return docs.join(gone, same, "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group.

    Rows without a doc_id stay, as do all rows of a group that share its kept doc_id.
    """
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    groups = simhash.near_duplicates(hashed, shingle_words=3, bits=3, carry=("text_hash",))
    return without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontaminate.contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without(docs, found.where(F.col("n_hit") > 0))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside the texts; every document stays."""
    masked = secrets.let(secrets.secret_spans(docs), lambda spans: secrets.redacted(F.col("text"), spans))
    return docs.withColumn("text", masked).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents in training sequences."""
    return packing.pack_documents(docs, queries.vocabulary_path(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_text),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
