"""History jobs: calendar, SCD2 dimensions and facts over every load of the feeds.

These rebuild the warehouse tables in one pass over all loads (a backfill).
The daily load (``plans.warehouse``) applies the same rules one load at a time
and gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_warehouse.operators import cleaning, dimensions, facts, scd2
from rental_warehouse.plans.warehouse import Warehouse
from rental_warehouse.session import run_dir
from rental_warehouse.sources import feeds
from rental_warehouse.sources.store import TableStore

DEFAULT_AS_OF = dt.datetime(2025, 6, 7, 12, 0, 0)


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.batches(feeds.listing_feed(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load, the first and last day the calendar must cover."""
    cl = cleaning.clean_listings(feeds.listing_feed(spark, data_dir))
    cr = cleaning.clean_reviews(feeds.review_feed(spark, data_dir))
    return dimensions.date_bounds(cl, cr)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension covering every day any load needs."""
    return dimensions.dim_date(date_bounds(spark, data_dir))


def dim_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_room_type(_batches(spark, data_dir))


def dim_host_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host names and when they held, from a host dimension that is published after each load."""
    warehouse = Warehouse(spark, run_dir(spark, "hosts"))
    folder = warehouse.store.path("named_hosts")
    named = dimensions.host_appearances(_batches(spark, data_dir))
    named.hint("rebalance", "load_date", "host_id").write.partitionBy("load_date").parquet(folder)
    hosts = spark.read.schema(named.schema).parquet(folder)
    for (day,) in hosts.select("load_date").distinct().orderBy("load_date").collect():  # one small row for each load
        warehouse.load_hosts(hosts.where(F.col("load_date") == F.lit(day)), day)
    return warehouse.dimension("dim_host")


def dim_neighbourhood_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_neighbourhood_scd2(_batches(spark, data_dir))


def dim_listing_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_listing_scd2(_batches(spark, data_dir))


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.detect_changes(_batches(spark, data_dir))


def fact_listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily snapshots as stored, partitioned by load date. A row without its dimension versions is an error."""
    store = TableStore(spark, run_dir(spark, "snapshots"))
    rows = facts.fact_listing_snapshots(_batches(spark, data_dir))
    store.add_loads("snapshots", rows, "all", ("listing_id",))
    stored = spark.read.schema(rows.schema).parquet(store.path("snapshots")).select(rows.columns)
    loose = stored.where("listing_version IS NULL OR host_id IS NOT NULL AND host_version IS NULL").limit(1).count()
    if loose:
        raise ValueError("a snapshot refers to a listing or host that its dimension does not have")
    return stored


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reviews, partitioned by the load that added them, after the newest load has run twice."""
    warehouse = Warehouse(spark, run_dir(spark, "reviews"))
    reviews = feeds.review_feed(spark, data_dir)
    first_loads = facts.first_loads(feeds.listing_feed(spark, data_dir))
    warehouse.load_reviews(reviews, first_loads)
    newest = max(warehouse.store.runs())
    warehouse.load_reviews(reviews.where(F.col("load_date") == F.lit(newest)), first_loads)
    return warehouse.review_facts()


def dimension_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Listing attributes as recorded at moment ``at``."""
    versions = dim_listing_scd2(spark, data_dir)
    return scd2.as_of(versions, F.lit(at).cast("timestamp_ntz")).select(
        "listing_id", "version", "name", "latitude", "longitude", "license"
    )


def snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.snapshot_trend(fact_listing_snapshots(spark, data_dir))


def host_name_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.host_name_change_log(dimensions.dim_host_scd2(_batches(spark, data_dir)))


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SCD2 invariants checked over the three history dimensions."""
    b = _batches(spark, data_dir)
    return (
        scd2.integrity_audit(dimensions.dim_host_scd2(b), dimensions.HOST_KEY, "dim_host")
        .unionByName(scd2.integrity_audit(dimensions.dim_neighbourhood_scd2(b), dimensions.NEIGHBOURHOOD_KEY, "dim_neighbourhood"))
        .unionByName(scd2.integrity_audit(dimensions.dim_listing_scd2(b), dimensions.LISTING_KEY, "dim_listing"))
    )
