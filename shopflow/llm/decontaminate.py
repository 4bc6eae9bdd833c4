"""Passages of benchmark items inside training documents, found by winnowing.

A window of ``window`` words has ``window - gram + 1`` word grams; its
fingerprint is the smallest of their hashes (Schleimer et al. 2003).  A shared
window has the same grams on both sides, so it has the same fingerprint: a
document that shares none with the benchmark holds no window of it.  Only
documents with a common fingerprint are compared window by window, word for
word, and neighbouring hits extend to whole passages.

Items with fewer words than a window are one window of their own length.  They
are too short for fingerprints and are looked up directly.

Words are runs of letters, digits and non-ASCII characters with A-Z
lower-cased.  Defined cases: null texts have no words and items without words
match nothing; an item without an id marks words but is not listed; repeated
rows each get their own result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.plans.common import persist_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS_IN_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS_IN_ANY_CASE), "")).cast("long")


def _with_fingerprints(df: DataFrame, window: int, gram: int) -> DataFrame:
    """Add ``fingerprints``: the distinct smallest gram hashes of the windows of ``words``.

    Every step has its own projection, so it is computed once per row and not
    once per window.  Results are exploded with ``explode_outer``: the filter
    that Spark derives from ``explode`` would repeat all steps inside a scan.
    """
    n = F.size("words")
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    df = df.withColumn("grams", F.when(n >= window, F.transform(
        F.sequence(F.lit(0), n - gram),
        lambda i: F.xxhash64(*[F.get(F.col("hashes"), i + k) for k in range(gram)]))))
    return df.withColumn("fingerprints", F.when(n >= window, F.array_distinct(F.transform(
        F.sequence(F.lit(0), n - window),
        lambda i: F.least(*[F.get(F.col("grams"), i + k) for k in range(window - gram + 1)]))))).drop("hashes", "grams")


def _windows(df: DataFrame, sizes: list[int], *keep: str) -> DataFrame:
    """One row (``keep``, size, start, window) for every run of as many words as one of ``sizes``."""
    n = F.size("words")

    def of(size: int) -> Column:
        return F.when(n >= size, F.transform(F.sequence(F.lit(0), n - size), lambda i: F.struct(
            F.lit(size).alias("size"), i.alias("start"), F.array_join(F.slice("words", i + 1, F.lit(size)), " ").alias("window"))))

    listed = F.flatten(F.array_compact(F.array(*map(of, sizes))))
    return df.select(*keep, F.explode_outer(listed).alias("w")).select(*keep, "w.*")


def _covered(ranges: Column) -> Column:
    """Number of words inside ranges (start, size) that are sorted by start."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(ranges, state, lambda s, r: F.struct(
        F.greatest(s["end"], r["start"] + r["size"]).alias("end"),
        (s["words"] + F.greatest(F.lit(0), r["start"] + r["size"] - F.greatest(s["end"], r["start"]))).alias("words")))["words"]


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, text_hash, n_words, n_hit and item_ids.

    n_hit counts the words inside any window that also stands in ``benchmark``
    (item_id, text); item_ids lists the items with such a window, sorted as
    strings.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    key = ["doc_id", "text_hash"]
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words")) \
        .where(F.size("words") > 0)
    long_items = items.where(F.size("words") >= window)
    known = _with_fingerprints(long_items, window, gram).select(F.explode_outer("fingerprints").alias("fingerprint")).distinct()
    marked = _with_fingerprints(docs.select(*key, words(F.col("text")).alias("words")), window, gram)
    # Stored, so that Spark knows how few they are before it reads the texts again.
    suspects = persist_table(docs.sparkSession, marked.select(*key, F.explode_outer("fingerprints").alias("fingerprint"))
                             .join(known, "fingerprint").select(*key).distinct(), "decontamination-suspects")
    compared = _null_safe(docs, suspects, key, "left_semi").select(*key, words(F.col("text")).alias("words"))
    found, looked_up = _windows(compared, [window], *key), _windows(long_items, [window], "item_id")
    short_items = items.where(F.size("words") < window).select(
        "item_id", F.size("words").alias("size"), F.lit(0).alias("start"), F.array_join("words", " ").alias("window"))
    if sizes := sorted(r[0] for r in short_items.select("size").distinct().collect()):
        found = found.unionByName(_windows(docs.select(*key, words(F.col("text")).alias("words")), sizes, *key))
        looked_up = looked_up.unionByName(short_items)
    by_window = looked_up.groupBy("size", "window").agg(F.collect_set("item_id").alias("items"))
    hits = found.join(by_window, ["size", "window"]).groupBy(*key).agg(
        F.sort_array(F.collect_set(F.struct("start", "size"))).alias("ranges"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    counted = docs.select(*key, word_count(F.col("text")).alias("n_words"))
    return _null_safe(counted, hits, key, "left").select(
        *key, "n_words", F.coalesce(_covered(F.col("ranges")), F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def _null_safe(left: DataFrame, right: DataFrame, key: list[str], how: str) -> DataFrame:
    """Equi-join on ``key`` in which nulls match; the key columns of ``left`` stay."""
    right = right.withColumnsRenamed({k: f"_{k}" for k in key})
    joined = left.join(right, [left[k].eqNullSafe(right[f"_{k}"]) for k in key], how)
    return joined.drop(*[f"_{k}" for k in key])
