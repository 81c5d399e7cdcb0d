"""The daily feeds as delivered: listings, reviews and raw CSV drops.

Each feed is a Parquet table under a data folder; ``listing_feed`` and
``review_feed`` hold the staging form of every load, keyed by ``load_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_FEED = "listing_feed"
REVIEW_FEED = "review_feed"
FEED_FILES = "feed_files"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTING_FEED)


def review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEW_FEED)


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_FILES)
