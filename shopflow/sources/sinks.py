"""Writers: JSON lines, Parquet table versions and committed snapshots."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line, written by the executors (nothing is collected).

    NULL fields are kept as explicit ``null`` so every line carries every column.
    """
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_jsonl(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write tables of a snapshot that is not valid yet (see ``commit_snapshot``)."""

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")

    # the tables are independent Spark jobs, submitted together so they share the cluster
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(write, tables.items()))


def commit_snapshot(spark: SparkSession, folder: str, tables: int) -> None:
    spark.createDataFrame([(tables,)], "tables INT").coalesce(1) \
        .write.mode("overwrite").json(f"{folder}/{COMMIT_MARKER}")


def write_snapshot(tables: dict[str, DataFrame], folder: str) -> str:
    """Write several tables as one snapshot, valid only once the marker lands.

    Parquet has no multi-table commit, so readers must ignore a snapshot folder
    without its marker; a retried write overwrites its own folder.
    """
    write_tables(tables, folder)
    commit_snapshot(next(iter(tables.values())).sparkSession, folder, len(tables))
    return folder


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when the snapshot in ``folder`` finished writing."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.schema("tables INT").json(f"{folder}/{COMMIT_MARKER}").count() > 0
    except AnalysisException:
        return False


def write_store(store, folder: str) -> str:
    """Write all eight store tables as one committed snapshot."""
    return write_snapshot(store.tables(), folder)
