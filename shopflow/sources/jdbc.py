"""Reading and writing the store through JDBC, in parallel id-range slices.

A plain ``spark.read.jdbc(url, table)`` pulls a whole table through one task.
Here each table is read as ``partitions`` slices of its integer key, with the
bounds taken from the database first, so the scan spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow import schema as S
from shopflow.sources.store import Store, conform

# Key column of each store table, used to slice reads.
KEY_COLUMN = {name: declared.fields[0].name for name, declared in S.STORE_TABLES.items()}


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict,
                    partitions: int = 8, db_table: str | None = None) -> DataFrame:
    """Read one table in ``partitions`` parallel slices of its key and conform it to the declared schema."""
    source = db_table or table
    key = KEY_COLUMN[table]
    # MIN and MAX run inside the database (aggregate push-down), quoted by Spark's dialect
    bounds = (spark.read.format("jdbc").options(url=url, dbtable=source, pushDownAggregate="true", **properties)
              .load().agg(F.min(key), F.max(key)).first())
    if bounds is None or bounds[0] is None:
        df = spark.read.jdbc(url, source, properties=properties)
    else:
        df = spark.read.jdbc(url, source, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                             numPartitions=partitions, properties=properties)
    return conform(df.toDF(*[c.lower() for c in df.columns]), S.STORE_TABLES[table], table)


def read_jdbc_store(spark: SparkSession, url: str, properties: dict, partitions: int = 8,
                    table_names: dict[str, str] | None = None) -> Store:
    """The eight store tables from a database; ``table_names`` maps ours to the database's."""
    names = table_names or {}
    return Store(**{t: read_jdbc_table(spark, url, t, properties, partitions, names.get(t)) for t in S.STORE_TABLES})


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append") -> None:
    df.write.jdbc(url, table, mode=mode, properties=properties)
