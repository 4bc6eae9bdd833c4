"""Prefix scans over an ordered log that stay parallel however the log is skewed.

A running value ("the largest ts among earlier events") over a whole log
would need one task to see every row.  Here the ordering column is cut into
buckets of a fixed width: each bucket is summarised by a partial aggregate,
the small table of bucket summaries gets its own prefix, and each bucket
then finishes its rows with a window that holds at most ``width`` rows
(the ordering column is unique).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               partition_cols: list[str] | None = None, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out_col``: max of ``value_col`` over rows with a smaller ``order_col``.

    With ``partition_cols`` the scan restarts for each partition key; the
    ordering column must be unique within a key.  NULL when no earlier row.
    """
    keys = list(partition_cols or [])
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(width)))
    summary = bucketed.groupBy(*keys, "_bucket").agg(F.max(value_col).alias("_bucket_max"))
    w_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select(*keys, "_bucket", F.max("_bucket_max").over(w_buckets).alias("_prior_max"))
    w_rows = Window.partitionBy(*keys, "_bucket").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_within_max", F.max(value_col).over(w_rows))
    return (within.join(prior, keys + ["_bucket"])
            .withColumn(out_col, F.greatest("_prior_max", "_within_max"))
            .drop("_bucket", "_prior_max", "_within_max"))


def last_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                partition_cols: list[str], width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the latest earlier row with a non-NULL value, per key."""
    keys = list(partition_cols)
    pair = F.when(F.col(value_col).isNotNull(), F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")))
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(width))).withColumn("_pair", pair)
    summary = bucketed.groupBy(*keys, "_bucket").agg(F.max("_pair").alias("_bucket_last"))
    w_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select(*keys, "_bucket", F.max("_bucket_last").over(w_buckets).alias("_prior"))
    w_rows = Window.partitionBy(*keys, "_bucket").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_within", F.max("_pair").over(w_rows))
    return (within.join(prior, keys + ["_bucket"])
            .withColumn(out_col, F.coalesce(F.col("_within.v"), F.col("_prior.v")))
            .drop("_bucket", "_pair", "_prior", "_within"))


def running_sum(df: DataFrame, order_col: str, value_col: str, out_col: str,
                partition_cols: list[str], width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``out_col``: sum of ``value_col`` up to and including each row, per key.

    Keys are never NULL; the ordering column is unique within a key.
    """
    keys = list(partition_cols)
    bucketed = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(width)))
    summary = bucketed.groupBy(*keys, "_bucket").agg(F.sum(value_col).alias("_bucket_sum"))
    w_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = summary.select(*keys, "_bucket", F.sum("_bucket_sum").over(w_buckets).alias("_prior"))
    w_rows = Window.partitionBy(*keys, "_bucket").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = bucketed.withColumn("_within", F.sum(value_col).over(w_rows))
    return (within.join(prior, keys + ["_bucket"])
            .withColumn(out_col, F.coalesce("_prior", F.lit(0)) + F.col("_within"))
            .drop("_bucket", "_prior", "_within"))
