"""Table storage for the warehouse: Parquet folders under one root.

Rows that belong to a load are added under its date and the generation of the run
that wrote them. The commit log says which generation of each load readers see, so
they never see a load half done, a failed run leaves only rows that nobody reads,
and the tables can be read as any earlier commit left them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

COMMIT_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType(), False),
    T.StructField("delivery", T.StringType()),
    T.StructField("generation", T.StringType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])


class Run(NamedTuple):
    """Where the rows of a load are stored: those delivered, and those derived from them."""

    delivery: str
    generation: str


def _file_system(spark: SparkSession, path: str):
    """The file system that a path names, and the path in its terms."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, p = _file_system(spark, path)
    return fs.exists(p)


class TableStore:
    """Reads and writes the tables of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    # -------------------------------------------------------------- commits

    def _log(self) -> list:
        """The commits in order; each has one small row for every load that it wrote or took back."""
        if not self.exists("_commits"):
            return []
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path("_commits")).orderBy("committed_at").collect()

    def runs(self, generation: str | None = None) -> dict[dt.date, Run]:
        """The loads that the warehouse holds, now or after the commit of ``generation``."""
        log = self._log()
        if generation is not None:
            until = max(r.committed_at for r in log if r.generation == generation)
            log = [r for r in log if r.committed_at <= until]
        newest = {r.load_date: Run(r.delivery, r.generation) for r in log}
        return {d: run for d, run in newest.items() if run.delivery is not None}

    def last_commit(self) -> tuple[dt.date, str] | None:
        """The newest load and the generation of the last commit."""
        runs = self.runs()
        return (max(runs), self._log()[-1].generation) if runs else None

    def commit(self, runs: dict[dt.date, Run], generation: str, withdrawn: tuple[dt.date, ...] = ()) -> None:
        """Show ``runs`` to readers, and the ``withdrawn`` loads no longer."""
        at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(d, *run, at) for d, run in runs.items()] + [(d, None, generation, at) for d in withdrawn]
        columns = {name: list(values) for name, values in zip(COMMIT_SCHEMA.fieldNames(), zip(*rows))}
        table = pa.table(columns, schema=to_arrow_schema(COMMIT_SCHEMA))
        self.spark.createDataFrame(table, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("_commits"))

    @staticmethod
    def new_generation(load_date: dt.date) -> str:
        return f"{load_date:%Y%m%d}-{uuid.uuid4().hex[:8]}"

    # -------------------------------------------------------------- rows by load

    def add_loads(self, table: str, df: DataFrame, generation: str, cluster_by: tuple[str, ...] = (), dealt: bool = False) -> None:
        """Add the rows of one or more loads, each under its ``load_date``.

        Rows are dealt by load date and ``cluster_by``: a day is spread over
        several tasks, hot keys are split, no task leaves a small file in every
        folder, and the sort within files lets Parquet statistics skip row groups.
        Rows that are ``dealt`` by load date already are not shuffled again.
        """
        rows = df if dealt else df.hint("rebalance", "load_date", *cluster_by)
        (rows.withColumn("generation", F.lit(generation)).sortWithinPartitions("load_date", "generation", *cluster_by)
         .write.mode("append").partitionBy("load_date", "generation").parquet(self.path(table)))

    def read_loads(self, table: str, schema: T.StructType, generations: dict[dt.date, str]) -> DataFrame:
        """Rows of the given loads, each from one generation. Other folders are not opened."""
        if not generations or not self.exists(table):
            return self.spark.createDataFrame([], schema)
        folders = [f"{d}/{generation}" for d, generation in generations.items()]
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("generation", T.StringType())]))
        return rows.parquet(self.path(table)).where(
            F.concat_ws("/", F.col("load_date").cast("string"), "generation").isin(folders)).select(*schema.fieldNames())

    def clear_values(self, table: str, column: str, keys: DataFrame) -> None:
        """Set a column to null in the rows with one of ``keys``, in every generation stored.

        Only folders that hold such a value are written again. They are complete in a
        scratch table before the first is replaced, so an interrupted run can be repeated.
        """
        if not self.exists(table):
            return
        stored = self.spark.read.parquet(self.path(table))
        folders = stored.where(F.col(column).isNotNull()).join(keys, keys.columns, "left_semi").select("load_date", "generation").distinct()
        value = F.when(F.col("_cleared").isNull(), F.col(column)).alias(column)
        changed = stored.join(F.broadcast(folders), ["load_date", "generation"], "left_semi").join(
            keys.withColumn("_cleared", F.lit(True)), keys.columns, "left").select(*[value if c == column else F.col(c) for c in stored.columns])
        with self.scratch() as work:
            changed.write.partitionBy("load_date", "generation").parquet(work)
            (self.spark.read.schema(stored.schema).parquet(work).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("load_date", "generation").parquet(self.path(table)))

    # -------------------------------------------------------------- other tables

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """A new folder for the intermediate tables of one load, removed at its end."""
        folder = f"{self.root}/_stage/{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            fs, p = _file_system(self.spark, folder)
            fs.delete(p, True)

    def overwrite(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))
