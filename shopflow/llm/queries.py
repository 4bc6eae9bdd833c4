"""Runnable jobs over a folder with the tables ``documents``, ``labels`` and ``benchmark``.

Each takes (spark, folder) and returns one row per document (packing: per piece).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (bpe_count, decontaminate, divergence, hard_negatives, licenses, mixing, ngram_lm, packing, pii,
                          quality, rules, secrets, simhash)

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _span_list(spans: Column) -> Column:
    """kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(spans: Column, kind: Column) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents that no model learns labels from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    trusted = labels.where((F.col("quality") == 1) & ~held_out(F.col("doc_id")))
    return quality.fit_quality_model(docs.where(~held_out(F.col("doc_id"))), trusted)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good text; 1 is predicted from 0.3 on."""
    docs = _table(spark, folder, "documents")
    model = quality_model(docs, _table(spark, folder, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of each document: exact ones counted and placed, all of them named."""
    found = _table(spark, folder, "documents").select("doc_id", licenses.notice_matches(F.col("text")).alias("m")).select("doc_id", "m.*")
    exact = F.filter("matches", lambda m: m["exact"])

    def names(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda m: m["first_word"])).alias("last_word"),
        names(exact).alias("base_labels"), names(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"), "matches")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items, with the items."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, bits=3)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each piece of each document in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary_path(), SEQUENCE_TOKENS)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document: plain forms counted and digested, all spans listed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    spans = docs.select("doc_id", pii.personal_spans(F.col("text"), pii.fit_span_model(docs)).alias("spans"))
    names = F.array(*map(F.lit, pii.KINDS))
    known = F.filter("spans", lambda s: s["known"])

    def listed(x: Column) -> Column:
        return _span_list(F.transform(x, lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"], s["end"])))

    counts = [_count_of(known, F.lit(k)).alias(f"n_{name}") for k, name in enumerate(pii.KINDS)]
    return spans.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: known shapes counted and digested, all spans listed."""
    found = secrets.with_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [_count_of(known, F.lit(k)).alias(f"n_{k}") for k in secrets.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(_span_list(known), 256).alias("base_sha256"), _span_list(F.col("secrets")).alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is to a bigram model of all documents."""
    return ngram_lm.score_texts(_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of form of each document, and whether the quality rules keep it."""
    judged = rules.with_verdict(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return judged.withColumn("base_failed", failed).withColumn("kept", F.col("kept") & ~failed)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 bytes and tokens of each document."""
    return (_table(spark, folder, "documents")
            .select("doc_id", bpe_count.token_counts(spark, F.col("text"), vocabulary_path()).alias("c"))
            .select("doc_id", "c.*").withColumn("over_limit", F.col("n_tokens") > 512))


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence between the sources of each language, and the 200 terms that mark each source."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for a hundredth of the vectors, against all of them.

    Every seventh vec_id takes the next label, so some rows are mislabelled as
    in a real collection.
    """
    anchor_label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = hard_negatives.prepared(_table(spark, folder, "embeddings"), anchor_label)
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
