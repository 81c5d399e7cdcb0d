"""Load jobs: the daily load, reruns and the staging step, against a fresh warehouse.

Each job builds its warehouse in a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_warehouse.config import DEFAULT_CONFIG
from rental_warehouse.functions.tiers import price_tier
from rental_warehouse.operators import cleaning
from rental_warehouse.plans.warehouse import Warehouse, load_summary
from rental_warehouse.session import run_dir
from rental_warehouse.sources import feeds


def _load_dates(feed: DataFrame) -> list[dt.date]:
    """The distinct load dates (one small row each)."""
    return [r[0] for r in feed.select("load_date").distinct().orderBy("load_date").collect()]


def run_daily_load(spark: SparkSession, data_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """One daily load on an empty warehouse; returns the row count of every table.

    ``load_date`` defaults to the newest load of the listing feed.
    """
    lf = feeds.listing_feed(spark, data_dir)
    rf = feeds.review_feed(spark, data_dir)
    if load_date is None:
        load_date = lf.agg(F.max("load_date")).collect()[0][0]
    wh = Warehouse(spark, run_dir(spark, "warehouse"))
    wh.load(lf.where(F.col("load_date") == F.lit(load_date)), rf.where(F.col("load_date") == F.lit(load_date)), load_date)
    return wh.row_counts()


def stage_overwrite(spark: SparkSession, data_dir: str, first: dt.date | None = None,
                    second: dt.date | None = None) -> DataFrame:
    """Stage one load then another; the staging tables keep only the second."""
    from rental_warehouse.plans.warehouse import LISTING_STAGING_COLUMNS
    from rental_warehouse.sources.store import TableStore

    lf = feeds.listing_feed(spark, data_dir)
    rf = feeds.review_feed(spark, data_dir)
    if first is None or second is None:
        lo, hi = lf.agg(F.min("load_date"), F.max("load_date")).collect()[0]
        first, second = first or lo, second or hi
    store = TableStore(spark, run_dir(spark, "staging"))
    for d in (first, second):
        load_id = f"{d:%Y%m%d}_000000"
        day = F.col("load_date") == F.lit(d)
        store.overwrite("staging_listings", lf.where(day).select(F.lit(load_id).alias("load_id"), *LISTING_STAGING_COLUMNS))
        store.overwrite("staging_reviews", rf.where(day).select(F.lit(load_id).alias("load_id"), "load_date", "listing_id", "date"))
    return store.read("staging_listings")


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the newest load with a corrected batch and show that day's snapshots.

    The warehouse is first built over every load; the newest load is then
    rerun with a stand-in batch (its even listing ids, price plus 1.00,
    revenue and tier recomputed). Only that day's rows of those listings
    change, and running the rerun again changes nothing more.
    """
    lf = feeds.listing_feed(spark, data_dir)
    rf = feeds.review_feed(spark, data_dir)
    wh = Warehouse(spark, run_dir(spark, "warehouse"))
    wh.load_all(lf, rf)
    newest = max(wh.store.runs())
    day = F.col("load_date") == F.lit(newest)
    original = cleaning.batches(lf.where(day))
    price = F.col("price_clean") + F.lit(1).cast("decimal(12,2)")
    corrected = original.where(F.col("id") % 2 == 0).withColumn("price_clean", price.cast("decimal(12,2)"))
    corrected = corrected.withColumns({
        "estimated_revenue_365": cleaning.estimated_revenue(F.col("price_clean"), F.col("availability_365")),
        "price_tier": price_tier(F.col("price_clean")),
    })
    wh.load(lf.where(day), rf.where(day), newest, staged_listings=corrected)
    return wh.snapshots().where(day).select(
        "listing_id", "load_date", "price", "estimated_revenue_365", "price_tier", "availability_365")


def staging_from_drops(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Listing and review rows of the raw CSV drops in the staging form of the feeds.

    Listing records are cast leniently; ``row_num`` numbers a load's records in
    arrival order across its files: each file's records keep their position,
    shifted by the records of the load's earlier files. The offsets come from a
    table with one row per file, so no window runs over the records themselves.
    """
    from rental_warehouse.functions.parse import lenient_integer
    from rental_warehouse.plans.warehouse import LISTING_STAGING_COLUMNS
    from rental_warehouse.sources import csv_drops

    records = csv_drops.read_listings_csv(files)
    conformed = csv_drops.conform_listings(records).withColumnRenamed("row_num", "file_row").withColumn(
        "last_review", F.date_format("last_review", "yyyy-MM-dd"))
    per_file = files.where(F.col("kind") == "listings").select("file_name", "load_date", "received_at").join(
        records.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n")), "file_name", "left")
    w = Window.partitionBy("load_date").orderBy("received_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("file_name", "load_date",
                              F.coalesce(F.sum(F.coalesce("_n", F.lit(0))).over(w), F.lit(0)).alias("_offset"))
    listings = conformed.join(offsets, "file_name").withColumn("row_num", F.col("_offset") + F.col("file_row"))
    reviews = csv_drops.read_reviews_csv(files).select(
        "load_date", lenient_integer("listing_id", "bigint").alias("listing_id"), "date")
    return listings.select(*LISTING_STAGING_COLUMNS), reviews


def csv_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV drops, load date by load date, through stage, checks, cleaning and the warehouse.

    Returns the per-load summary of the warehouse built from the drops alone.
    """
    from rental_warehouse.sources.csv_drops import missing_columns

    files = feeds.feed_files(spark, data_dir)
    work = run_dir(spark, "parsed-drops")
    parsed = []
    for name, rows in zip(("listings", "reviews"), staging_from_drops(files)):
        rows.write.partitionBy("load_date").parquet(f"{work}/{name}")  # each drop is parsed once
        parsed.append(spark.read.schema(rows.schema).parquet(f"{work}/{name}").select(rows.columns))
    listings, reviews = parsed
    lacking = missing_columns(files, {"listings": DEFAULT_CONFIG.required_listing_columns, "reviews": DEFAULT_CONFIG.required_review_columns})
    wh = Warehouse(spark, run_dir(spark, "warehouse"))
    for d in _load_dates(files):
        day = F.col("load_date") == F.lit(d)
        wh.load(listings.where(day), reviews.where(day), d, lacking={kind: lacking.get((d, kind), []) for kind in ("listings", "reviews")})
    return load_summary(wh)
