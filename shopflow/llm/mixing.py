"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Every source has a target number of words.  All its documents are taken as many
whole times as the target allows; the rest is a sample.  A document that should
still occur with probability p and has the random number u gets the rank

    (u / (1 - u)) / (p / (1 - p)),

and the documents with the smallest ranks are taken (Rosen 1997).  The sample's
size is fixed in words: ranks are followed until the next document no longer
fits, and one last document, the one whose size comes closest, fills the gap.

A source's documents are never gathered or sorted as a whole: they are counted
in about sqrt(n) ranges of ranks, and only the range in which the sample ends is
put in order.  u is a hash of the document, so reruns agree.

Defined cases: null texts have size 0; a null source is a source of its own, the
last one; rows equal in all columns used share one fate; sources without words
have target 0; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.ids import number_rows
from shopflow.operators.lineage import cut

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(sources: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size): ``share`` of all words, dealt by weight.

    Sources in code-point order, null last, take ``weights`` in turn.  No target
    exceeds ``most_copies`` times its source; what is over is dealt to the
    others by weight until no target is too high.
    """
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "place", 0)
    taking_turns = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    weighted = cut(numbered.withColumn("weight", taking_turns).withColumn("limit", F.col("source_size") * float(most_copies)))
    wanted = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1
    while True:
        full = F.col("weight") * level >= F.col("limit")
        held, open_weight, n_full = weighted.agg(
            F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight"))), F.count_if(full)).first()
        if n_full == before or not open_weight:
            break
        level, before = (wanted - (held or 0)) / open_weight, n_full
    return weighted.select("source", "source_size", F.least(F.col("weight") * level, "limit").alias("target"))


def _same(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """``left`` with the columns of ``right``, which has one row per source."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def copies(docs: DataFrame, targets: DataFrame, likely: Column | None = None) -> DataFrame:
    """Add to ``docs`` how many ``copies`` of each document the mix takes, its source_size and target.

    ``docs`` has doc_id, source, size and a random number u in (0, 1);
    ``targets`` has one row (source, source_size, target) for each source.
    Where ``likely`` is given, a positive number with mean 1 for each document,
    documents are sampled in proportion to it.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    dealt = targets.withColumn("whole", F.floor(ratio)).withColumn("chance", ratio - F.col("whole")) \
        .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
    p = F.least(F.col("chance") * (F.lit(1.0) if likely is None else likely), F.lit(1.0))
    odds, odds_against = F.col("u") * (1 - p), p * (1 - F.col("u"))
    ranked = cut(_same(docs, dealt)
                 .withColumn("rank", F.when(p > 0, odds / (odds + odds_against)).otherwise(1.0))  # r / (1 + r) for the rank r
                 .withColumn("key", F.struct("rank", "u", "doc_id", "size")))

    counts = ranked.groupBy("source").agg(F.ceil(F.sqrt(F.count("*"))).alias("ranges"))
    in_range = F.floor(F.col("rank") * F.col("ranges"))
    words = _same(ranked, counts).groupBy("source", "wanted", in_range.alias("range")).agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    last = (words.withColumn("before", so_far - F.col("words")).where(F.col("before") + F.col("words") > F.col("wanted"))
            .groupBy("source").agg(F.min(F.struct("range", "before")).alias("last")))

    ending = _same(_same(ranked, counts), last).where(in_range == F.col("last.range"))
    so_far = F.col("last.before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    fits = F.col("so_far") <= F.col("wanted")
    ends = cut(ending.withColumn("so_far", so_far).groupBy("source").agg(
        F.max(F.when(fits, F.col("key"))).alias("end"), F.min("key").alias("start"),
        (F.max("wanted") - F.max(F.when(fits, F.col("so_far")).otherwise(F.col("last.before")))).alias("gap")))

    fits = F.when(F.col("end").isNull(), F.col("key") < F.col("start")).otherwise(F.col("key") <= F.col("end"))
    sample = _same(ranked, ends, "left").withColumn("fits", fits)
    fillers = (sample.where(~F.col("fits") & (F.col("size") < 2 * F.col("gap"))).groupBy("source")
               .agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "key"))["key"].alias("filler")))
    once_more = (F.col("size") > 0) & (F.col("fits") | F.coalesce(F.col("key") == F.col("filler"), F.lit(False)))
    return _same(sample, fillers, "left").select(
        *docs.columns, "source_size", "target", (F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("long")).alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, most_copies: float = 2.0, seed: int = 1) -> DataFrame:
    """doc_id, source, size, source_size, target and copies for each row of ``docs`` (doc_id, text, source)."""
    random = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = cut(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), random.alias("u")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return copies(sized, weighted_targets(sources, weights, share, most_copies)).drop("u")
