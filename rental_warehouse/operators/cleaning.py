"""Cleaning and derived columns for listing and review rows.

All of it is per-row projection (no shuffle) except ``loadable_listings``,
which keeps the last row of each listing id per load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rental_warehouse.config import DEFAULT_CONFIG, WarehouseConfig
from rental_warehouse.functions.parse import nan_to_null, parse_iso_date, parse_price
from rental_warehouse.functions.text import clean_text, empty_to_null
from rental_warehouse.functions.tiers import price_tier

TEXT_COLUMNS = ("name", "host_name", "neighbourhood_group", "neighbourhood", "room_type", "license")

CLEAN_LISTING_COLUMNS = (
    "load_date", "row_num", "id", "name", "host_id", "host_name", "neighbourhood_group",
    "neighbourhood", "latitude", "longitude", "room_type", "price", "price_clean",
    "minimum_nights", "number_of_reviews", "last_review_date", "reviews_per_month",
    "calculated_host_listings_count", "availability_365", "number_of_reviews_ltm", "license",
    "estimated_revenue_365", "occupancy_rate", "price_tier",
)

LOADABLE_COLUMNS = (
    "load_date", "id", "row_num", "name", "host_id", "host_name", "neighbourhood_group",
    "neighbourhood", "latitude", "longitude", "room_type", "price_clean", "minimum_nights",
    "number_of_reviews", "last_review_date", "reviews_per_month", "calculated_host_listings_count",
    "availability_365", "number_of_reviews_ltm", "license", "estimated_revenue_365",
    "occupancy_rate", "price_tier",
)


def estimated_revenue(price_clean: Column, availability: Column) -> Column:
    """Price times the *available* share of the year, to the cent.

    Revenue is defined on the available days by design: a fully booked listing
    (availability 0) earns 0 and the figure never exceeds one night's price
    for valid availability. It is not clamped, so out-of-range availability
    shows through. NULL price gives NULL.
    """
    days = F.coalesce(availability, F.lit(0)).cast("decimal(10,0)")
    return F.round(price_clean * days / F.lit(365).cast("decimal(3,0)"), 2).try_cast("decimal(12,2)")


def occupancy_rate(availability: Column) -> Column:
    """Booked share of the year, ``1 - availability / 365`` to 4 places, clamped to [0, 1]."""
    days = F.coalesce(availability, F.lit(0)).cast("decimal(10,0)")
    rate = F.round(F.lit(1).cast("decimal(1,0)") - days / F.lit(365).cast("decimal(3,0)"), 4)
    return F.least(F.lit(1), F.greatest(F.lit(0), rate)).cast("decimal(5,4)")


def clean_listings(feed: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every listing row with stripped text, a parsed price and four derived columns.

    Text: leading and trailing white space removed and the literal ``nan``
    turned into NULL. ``price_clean`` parses the price text;
    ``estimated_revenue_365``, ``occupancy_rate`` and ``price_tier`` derive
    from it. ``last_review`` becomes a date; NaN review rates become NULL.
    Nothing is dropped.
    """
    parsed = {
        **{c: clean_text(c) for c in TEXT_COLUMNS},
        "price_clean": parse_price("price"),
        "last_review_date": parse_iso_date("last_review"),
        "reviews_per_month": nan_to_null("reviews_per_month"),
    }
    derived = {
        "estimated_revenue_365": estimated_revenue(F.col("price_clean"), F.col("availability_365")),
        "occupancy_rate": occupancy_rate(F.col("availability_365")),
        "price_tier": price_tier("price_clean", config),
    }
    # Prices are parsed in a projection of their own; within one, each use would parse them again.
    typed = feed.select(*[parsed[c].alias(c) if c in parsed else F.col(c) for c in CLEAN_LISTING_COLUMNS if c not in derived])
    return typed.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in CLEAN_LISTING_COLUMNS])


def clean_reviews(feed: DataFrame) -> DataFrame:
    """Every review row with its date parsed as ``yyyy-MM-dd``; bad dates become NULL."""
    return feed.select(
        "load_date",
        F.col("listing_id").cast("bigint").alias("listing_id"),
        F.col("date").cast("string").alias("date"),
        parse_iso_date("date").alias("review_date"),
    )


def loadable_listings(clean: DataFrame) -> DataFrame:
    """One row per (load_date, id): the last in file order of each load's listings.

    Rows without ``id`` or ``host_id`` cannot be loaded and are dropped. An
    empty or missing room type becomes ``Unknown``; other empty texts become
    NULL. The ``row_number() = 1`` filter lets Spark cut each partition to its
    local winners before the shuffle.
    """
    w = Window.partitionBy("load_date", "id").orderBy(F.col("row_num").desc())
    fixed = {c: empty_to_null(c) for c in ("name", "host_name", "neighbourhood", "neighbourhood_group", "license")}
    fixed["room_type"] = F.coalesce(empty_to_null("room_type"), F.lit("Unknown"))
    ranked = clean.where(F.col("id").isNotNull() & F.col("host_id").isNotNull()).select(
        *[fixed[c].alias(c) if c in fixed else F.col(c) for c in LOADABLE_COLUMNS],
        F.row_number().over(w).alias("_rn"),
    )
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def batches(listing_feed: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Loadable listings of every load in the feed."""
    return loadable_listings(clean_listings(listing_feed, config))


def dealt_batches(listing_feed: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows of ``batches``, dealt by load date and listing so that they can be stored as they are.

    Finding the last row of each listing and storing by load date take one shuffle together.
    """
    return batches(listing_feed.repartitionByRange("load_date", "id"), config)


def latest_load(feed: DataFrame) -> DataFrame:
    """Rows of the newest ``load_date`` in a feed.

    The maximum is a scalar subquery, evaluated once and applied as a filter on
    the scan, so a feed partitioned by load date reads one partition and a flat
    one is cut before any shuffle.
    """
    newest = feed.agg(F.max("load_date")).scalar()
    return feed.where(F.col("load_date") == newest)


def latest_batch(listing_feed: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Loadable listings of the newest load of the listing feed."""
    return batches(latest_load(listing_feed), config)
