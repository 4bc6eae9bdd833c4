"""Consistent columnar snapshots of the store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.ids import max_id
from shopflow.sources.sinks import is_committed, write_snapshot
from shopflow.sources.store import Store, register_views


def snapshot_store(store: Store, folder: str) -> DataFrame:
    """Write every store table to ``folder`` (valid once its marker lands) and count the rows written.

    The counts are taken from the written files, so they describe the snapshot itself.
    """
    write_snapshot(store.tables(), folder)
    spark = store.product.sparkSession
    if not is_committed(spark, folder):
        raise RuntimeError(f"snapshot in {folder} did not commit")
    written = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in store.tables()}
    register_views(Store(**written))
    counts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
              .groupBy("table_name").agg(F.sum("rows").cast("bigint").alias("rows"))
              for name, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


def row_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """(table_name, id, change) for each key, the first column, whose row was added, removed or changed.

    Both versions have the same columns.  NULL equals NULL, and texts compare exactly.
    """
    key, *rest = before.columns
    old, new = (df.select(F.col(key).alias("id"), F.struct(*rest).alias(side)) for df, side in ((before, "old"), (after, "new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (old.join(new, "id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(F.lit(name).alias("table_name"), "id", change.alias("change")))


def appended_rows(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """The same for a table that only gained rows, whose ids continue after its largest; no row is compared."""
    return after.where(F.col("id") > max_id(before)).select(F.lit(name).alias("table_name"), "id", F.lit("added").alias("change"))
