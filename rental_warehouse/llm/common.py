"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_warehouse.session import run_dir

#: Tables of at most this many narrow rows are sent to every executor; larger ones are shuffled.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def share(column: str, parts: int) -> Column:
    """The remainder of a column's CRC-32 as text: the same share of rows everywhere."""
    return F.crc32(F.col(column).cast("string")) % parts


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows as a table in the shared folder: computed once, whatever reads them later."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """A written table of narrow rows, marked for broadcast if it has few enough of them."""
    return F.broadcast(df) if df.count() <= limit else df
