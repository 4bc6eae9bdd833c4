"""Dense, ordered numbering of rows without sending them through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.lineage import cut

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: list[Column], name: str, start: int | Column = 1) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``.

    The rows are range-partitioned and sorted by ``order`` (the order must be
    total for a reproducible numbering), each partition numbers its own rows,
    and a small table of per-partition counts (one row per partition, so its
    size is bounded by the partition count) gives each partition its offset.
    The tagged rows are stored first: counts and rows must come from the same
    partitions, which a second run of the sort would not guarantee.
    """
    tagged = cut(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)) \
                   .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + start_col)
                        .cast("bigint"))
            .drop("_mid", "_part", "_local", "_offset"))


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest value of an id column, 0 for an empty table (a single scalar)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def append_rows(table: DataFrame, rows: DataFrame, order: list[Column], id_col: str = "id") -> DataFrame:
    """Append ``rows`` to ``table`` under fresh ids continuing after the table's largest, in ``order``."""
    numbered = number_rows(rows.drop(id_col) if id_col in rows.columns else rows, order, id_col,
                           max_id(table, id_col) + 1)
    return table.unionByName(numbered.select(*table.columns))


def flag_repeats(df: DataFrame, key: list[str], order: str, out: str = "is_repeat") -> DataFrame:
    """Flag every row whose key already appeared on an earlier row (by ``order``).

    The first use per key is a partial aggregate joined back, so a key held
    by a huge share of the rows is never gathered in one task.
    """
    first = df.groupBy(*key).agg(F.min(order).alias("_first"))
    return df.join(first, key, "left").withColumn(out, F.col(order) > F.col("_first")).drop("_first")
