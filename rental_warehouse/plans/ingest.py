"""Ingest jobs over the raw CSV drops of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rental_warehouse.config import DEFAULT_CONFIG
from rental_warehouse.sources import csv_drops, feeds


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_files(spark, data_dir)


def read_csv_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_drops.read_csv_encoding(_files(spark, data_dir))


def read_listings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_drops.read_listings_csv(_files(spark, data_dir))


def read_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_drops.read_reviews_csv(_files(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_drops.conform_listings(read_listings_csv(spark, data_dir))


def listings_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_drops.header_check(_files(spark, data_dir), "listings", DEFAULT_CONFIG.required_listing_columns)


def reviews_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_drops.header_check(_files(spark, data_dir), "reviews", DEFAULT_CONFIG.required_review_columns)
