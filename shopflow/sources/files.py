"""Raw inputs kept as files: catalog feeds as text files, order requests as JSON lines.

Both produce the same columns as the logged tables, so every job accepts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.ids import number_rows
from shopflow.operators.lineage import cut


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Every file directly under ``path`` (empty ones included), through Hadoop's FileSystem API.

    Spark's file readers skip zero-length files, but an empty catalog upload is
    an upload too, so the listing comes from the file system itself.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(st.getPath()) for st in fs.listStatus(folder) if st.isFile()
                  and not st.getPath().getName().startswith((".", "_")))


def read_catalog_files(spark: SparkSession, path: str, sender: str) -> DataFrame:
    """One upload per file under ``path``, its whole text (UTF-8) as ``content``.

    Each file is one row, so line numbers stay exact and files are read in
    parallel; empty files are kept with empty content.  Uploads are numbered
    by file name.
    """
    texts = spark.read.format("binaryFile").load(path) \
        .select(F.col("path").alias("file_name"), F.col("content").cast("string").alias("content"))
    listed = spark.createDataFrame([(f,) for f in list_files(spark, path)], "file_name STRING")
    files = listed.join(texts, "file_name", "left").withColumn("content", F.coalesce("content", F.lit("")))
    return number_rows(files, [F.col("file_name")], "upload_id", 1).select(
        "upload_id", F.current_timestamp().alias("ts"), F.lit(sender).alias("email"), "file_name", "content")


def write_feed(contents: DataFrame, order: str, path: str) -> None:
    """Write texts as one UTF-8 file in the folder ``path``, by ``order``, a line end after each.

    ``contents`` has the columns content and ``order``.  One task writes the
    file and streams the sorted rows into it; they need not fit in its memory.
    """
    contents.where(F.col("content").isNotNull()).orderBy(order).select("content").coalesce(1).write.text(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a text file of any size, read by many tasks, numbered from 0.

    Only '\\n' ends a line.  Each slice of the file numbers its own lines; the
    number of lines in the slices before it (one row per slice) is then added.
    The rows are stored first, so that counts and lines come from the same slices.
    """
    read = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_block_start").alias("slice"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    lines = cut(read)
    before = F.sum("n").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = (lines.groupBy("slice").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
              .select("slice", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("offset")))
    return lines.join(F.broadcast(slices), "slice").select((F.col("at") + F.col("offset")).alias("line_no"), "line")


def read_order_request_files(spark: SparkSession, path: str) -> DataFrame:
    """Order requests stored as JSON lines with request_id, ts, email and the raw body text."""
    return spark.read.schema("request_id BIGINT, ts TIMESTAMP, email STRING, body STRING").json(path)
