"""Review files as a stream: running daily counts and first-arrival dedup.

A row is late when its review date lies more than ``late_after_days`` before the
greatest review date of all loads with an earlier load date. Spark's own watermark
follows micro-batches, which need not be loads: a load may arrive in many files,
and several loads at once. So each batch records the greatest date of every load
in it in a small table, and rows are held against the loads before their own.
Every output is written under the batch id with dynamic partition overwrite, so a
batch replayed after a restart replaces its own output and the stream's checkpoint
makes the whole job exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_warehouse.functions.parse import parse_iso_date
from rental_warehouse.sources.store import path_exists

REVIEW_SCHEMA = "load_date date, listing_id bigint, date string"
PAIR_SCHEMA = "listing_id bigint, review_date date, first_load_date date, batch_id bigint, month string"


def review_file_stream(spark: SparkSession, drop_dir: str) -> DataFrame:
    """Parquet review files arriving in ``drop_dir`` or folders below it."""
    return spark.readStream.schema(REVIEW_SCHEMA).option("recursiveFileLookup", "true").parquet(drop_dir)


class _LoadMarks:
    """The greatest review date of each load, as far as its files have arrived."""

    SCHEMA = "load_date date, max_date date, batch_id bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def record(self, dated: DataFrame, batch_id: int) -> None:
        marks = dated.groupBy("load_date").agg(F.max("review_date").alias("max_date")).withColumn("batch_id", F.lit(batch_id))
        (marks.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))

    def not_late(self, dated: DataFrame, batch_id: int, late_after_days: int) -> DataFrame:
        """The rows of a recorded batch that are not late; the table of thresholds has one row for each load."""
        earlier = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
        marks = self.spark.read.schema(self.SCHEMA).parquet(self.path).where(F.col("batch_id") <= batch_id)
        thresholds = marks.groupBy("load_date").agg(F.max("max_date").alias("max_date")).select(
            "load_date", F.date_sub(F.max("max_date").over(earlier), late_after_days).alias("threshold"))
        return dated.join(F.broadcast(thresholds), "load_date").where(
            F.col("threshold").isNull() | (F.col("review_date") >= F.col("threshold"))).drop("threshold")


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("review_date", parse_iso_date("date")).where(F.col("review_date").isNotNull())


def run_daily_counts(spark: SparkSession, drop_dir: str, state_dir: str, late_after_days: int = 30) -> DataFrame:
    """Run the stream over every file present and return running counts per review day."""
    marks = _LoadMarks(spark, f"{state_dir}/load_marks")
    deltas_path = f"{state_dir}/day_counts"

    def per_batch(df: DataFrame, batch_id: int) -> None:
        dated = _dated(df)
        marks.record(dated, batch_id)
        counts = marks.not_late(dated, batch_id, late_after_days).groupBy("review_date").agg(F.count(F.lit(1)).alias("reviews"))
        (counts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(deltas_path))

    q = (review_file_stream(spark, drop_dir).writeStream.foreachBatch(per_batch)
         .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return daily_counts(spark, state_dir)


def daily_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Accepted reviews per review day over every batch processed so far."""
    return (spark.read.schema("review_date date, reviews bigint, batch_id bigint").parquet(f"{state_dir}/day_counts").groupBy("review_date")
            .agg(F.sum("reviews").cast("bigint").alias("reviews")))


def run_dedup(spark: SparkSession, drop_dir: str, state_dir: str, late_after_days: int = 30) -> DataFrame:
    """Run the stream and return each (listing, review day) pair once, at its first accepted arrival.

    Seen pairs are stored by review month, and each batch reads only the months it touches.
    """
    marks = _LoadMarks(spark, f"{state_dir}/load_marks")
    pairs_path = f"{state_dir}/pairs"

    def per_batch(df: DataFrame, batch_id: int) -> None:
        dated = _dated(df)
        marks.record(dated, batch_id)
        month = F.date_format("review_date", "yyyy-MM")
        fresh = (marks.not_late(dated, batch_id, late_after_days).where(F.col("listing_id").isNotNull())
                 .groupBy("listing_id", "review_date").agg(F.min("load_date").alias("first_load_date")))
        if path_exists(spark, pairs_path):
            months = [r[0] for r in fresh.select(month).distinct().collect()]  # one for each calendar month at most
            seen = spark.read.schema(PAIR_SCHEMA).parquet(pairs_path).where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
            fresh = fresh.join(seen.select("listing_id", "review_date"), ["listing_id", "review_date"], "left_anti")
        out = fresh.withColumns({"batch_id": F.lit(batch_id), "month": month})
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "month").parquet(pairs_path))

    q = (review_file_stream(spark, drop_dir).writeStream.foreachBatch(per_batch)
         .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return first_arrivals(spark, state_dir)


def first_arrivals(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(PAIR_SCHEMA).parquet(f"{state_dir}/pairs").select("listing_id", "review_date", "first_load_date")
