"""Helpers shared by the runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.session import new_work_dir
from shopflow.sources.sinks import read_jsonl, write_jsonl, write_table


def report_as_jsonl(spark: SparkSession, df: DataFrame, label: str, order: list | None = None) -> DataFrame:
    """Write a report as JSON lines (sorted when ``order`` is given) and return it re-read."""
    out = new_work_dir(spark, label)
    write_jsonl(df.orderBy(*order) if order else df, out)
    return read_jsonl(spark, out, df.schema)


def persist_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a result as Parquet and return the written table."""
    out = new_work_dir(spark, label)
    write_table(df, out)
    return spark.read.parquet(out)
