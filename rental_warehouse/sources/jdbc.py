"""Bulk transfer of a DataFrame to and from a relational database over JDBC.

The database is reached by an explicit connection URL (and driver class),
never chosen implicitly. Writes go through Spark's parallel JDBC writer in
batches; reads are split into id ranges so every executor reads its own slice.
The URL must name a database server that every executor can reach; a database
living inside one process cannot serve a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text columns are declared wide enough for long titles; other types map by default.
DEFAULT_COLUMN_TYPES = "name VARCHAR(4000), neighbourhood VARCHAR(1000), room_type VARCHAR(200)"


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = DEFAULT_COLUMN_TYPES, batch_size: int = 10000) -> None:
    """Replace ``table`` with the rows of ``df`` (one connection per partition)."""
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_table_by_range(spark: SparkSession, url: str, table: str, id_column: str, lower: int, upper: int,
                        partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel slices of ``id_column``.

    Spark's slices are half-open strides between the bounds, with the first and
    last open-ended, so rows outside ``[lower, upper]`` are still read and no
    row is read twice at a stride edge.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", id_column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def round_trip(batch: DataFrame, url: str, table: str, partitions: int = 8,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Write a batch of listings and read it back split by id range.

    The id bounds are one small aggregate; ids above 2^53 are handled as exact
    64-bit integers by both sides.
    """
    rows = batch.select("id", "host_id", "name", "neighbourhood", "room_type", "price_clean", "availability_365",
                        "load_date")
    write_table(rows, url, table, properties)
    lo, hi = rows.agg(F.min("id"), F.max("id")).first()
    if lo is None:
        return rows.limit(0)
    return read_table_by_range(batch.sparkSession, url, table, "id", lo, hi, partitions, properties)
