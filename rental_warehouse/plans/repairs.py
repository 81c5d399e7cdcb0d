"""Repairs of a stored warehouse: loads added late or taken back, and names erased.

Each job builds its warehouse in a new folder of the shared folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_warehouse.operators.compare import difference_totals
from rental_warehouse.plans.warehouse import Warehouse, load_summary
from rental_warehouse.session import run_dir
from rental_warehouse.sources import feeds

HISTORY_TABLES = ("dim_date", "dim_room_type", "dim_host", "dim_neighbourhood", "dim_listing", "fact_listing_snapshots", "fact_reviews")


def table_changes(warehouse: Warehouse, generation: str, since: dt.date) -> DataFrame:
    """What has changed in each table since the commit of ``generation``, by work on loads from ``since`` on.

    Tables are compared one after the other; each gives a single row of counts.
    """
    rows = []
    for name in HISTORY_TABLES:
        before, after = warehouse.table(name, generation), warehouse.table(name)
        held = before.count()
        if name.startswith("fact_"):  # rows of earlier loads are the same files
            before, after = [df.where(F.col("load_date") >= F.lit(since)) for df in (before, after)]
        removed, added = difference_totals(before, after).first()
        rows.append((name, held, held - removed + added, removed, added))
    return warehouse.spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, rows_removed bigint, rows_added bigint")


def backfill_missed_load(spark: SparkSession, data_dir: str, load_date: dt.date = dt.date(2025, 6, 5)) -> DataFrame:
    """All loads but one are in the warehouse; the missed one arrives late. Returns what it changed in each table."""
    listings, reviews = feeds.listing_feed(spark, data_dir), feeds.review_feed(spark, data_dir)
    missed = F.col("load_date") == F.lit(load_date)
    warehouse = Warehouse(spark, run_dir(spark, "missed-load"))
    before = warehouse.load_all(listings.where(~missed), reviews.where(~missed))
    warehouse.add_missed_load(listings.where(missed), reviews.where(missed), load_date)
    return table_changes(warehouse, before, load_date)


def withdraw_load(spark: SparkSession, data_dir: str, load_date: dt.date = dt.date(2025, 6, 9)) -> DataFrame:
    """A faulty load is taken back out of the warehouse. Returns what each load had added before and after that."""
    listings, reviews = feeds.listing_feed(spark, data_dir), feeds.review_feed(spark, data_dir)
    warehouse = Warehouse(spark, run_dir(spark, "withdrawn-load"))
    before = warehouse.load_all(listings, reviews)
    warehouse.withdraw_load(load_date)
    added = {"snapshot_rows": "snapshot_rows", "review_rows": "review_rows_added",
             "listing_versions": "listing_versions_opened", "host_versions": "host_versions_opened"}
    out = listings.select("load_date").distinct()
    for when, generation in (("before", before), ("after", None)):
        out = out.join(load_summary(warehouse, generation).select(
            "load_date", *[F.col(c).alias(f"{name}_{when}") for name, c in added.items()]), "load_date", "left")
    return out.select("load_date", *[F.coalesce(f"{name}_{when}", F.lit(0)).cast("bigint").alias(f"{name}_{when}")
                                     for name in added for when in ("before", "after")])


def host_erasure(spark: SparkSession, data_dir: str, host_ids: Sequence[int] = (77001,)) -> DataFrame:
    """Hosts have their names erased, then the newest load runs again. Returns the host dimension after that."""
    listings = feeds.listing_feed(spark, data_dir)
    reviews = spark.createDataFrame([], "load_date date, listing_id bigint, date string")
    newest = listings.agg(F.max("load_date")).collect()[0][0]
    latest = listings.where(F.col("load_date") == F.lit(newest))
    warehouse = Warehouse(spark, run_dir(spark, "erased-names"))
    warehouse.load_all(listings.where(F.col("load_date") < F.lit(newest)), reviews)
    warehouse.load(latest, reviews, newest)
    warehouse.erase_host_names(spark.createDataFrame([(i,) for i in host_ids], "host_id bigint"))
    warehouse.load(latest, reviews, newest)
    return warehouse.dimension("dim_host")
