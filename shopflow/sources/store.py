"""The store: the shop's eight tables as DataFrames with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopflow import schema as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Select the declared columns in declared order, failing on a type mismatch.

    Integer columns stored narrower than declared (for example INT for a BIGINT
    key) are widened; any other difference is an error rather than a silent cast.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    widen = {(T.IntegerType(), T.LongType()), (T.ShortType(), T.LongType()),
             (T.ShortType(), T.IntegerType()), (T.ByteType(), T.IntegerType()),
             (T.ByteType(), T.LongType()), (T.FloatType(), T.DoubleType()),
             (T.TimestampNTZType(), T.TimestampType())}
    cols = []
    for f in declared.fields:
        if f.name not in actual:
            raise ValueError(f"{name}: missing column {f.name}")
        got = actual[f.name]
        if got == f.dataType:
            cols.append(df[f.name])
        elif (got, f.dataType) in widen:
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"{name}.{f.name}: declared {f.dataType.simpleString()}, "
                             f"found {got.simpleString()}")
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the store or logs from ``folder/name.parquet``."""
    declared = S.ALL_TABLES[name]
    return conform(spark.read.parquet(table_path(folder, name)), declared, name)


@dataclass(frozen=True)
class Store:
    """The shop's tables.  Operators never change a Store; they return new ones."""

    product: DataFrame
    category: DataFrame
    product_category: DataFrame
    shop_order: DataFrame
    order_line: DataFrame
    escrow: DataFrame
    account: DataFrame
    account_role: DataFrame

    def with_tables(self, **tables: DataFrame) -> "Store":
        return replace(self, **tables)

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def read_store(spark: SparkSession, folder: str) -> Store:
    """Lazily read the eight store tables; nothing is scanned until an action."""
    return Store(**{name: read_table(spark, folder, name) for name in S.STORE_TABLES})


def register_views(store: Store, **extra: DataFrame) -> None:
    """Expose every table (and any extra DataFrame) to SQL under its name."""
    for name, df in {**store.tables(), **extra}.items():
        df.createOrReplaceTempView(name)
