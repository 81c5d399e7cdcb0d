"""Dimensions of the star: calendar, room types, hosts, neighbourhoods, listings.

``*_history`` functions rebuild a dimension over any number of loads in one
pass (a backfill); the daily load applies the same rules one load at a time.
A load takes effect at ``load_date 00:00:00`` (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rental_warehouse.config import DEFAULT_CONFIG, WarehouseConfig
from rental_warehouse.operators import scd2

HOST_KEY = ["host_id"]
LISTING_KEY = ["listing_id"]
NEIGHBOURHOOD_KEY = ["neighbourhood", "neighbourhood_group"]

HOST_TRACKED = (scd2.TrackedAttribute("host_name", scd2.TEXT),)


def listing_tracked(config: WarehouseConfig = DEFAULT_CONFIG) -> tuple[scd2.TrackedAttribute, ...]:
    tol = config.coordinate_tolerance
    return (
        scd2.TrackedAttribute("name", scd2.TEXT),
        scd2.TrackedAttribute("latitude", scd2.COORD, tol),
        scd2.TrackedAttribute("longitude", scd2.COORD, tol),
        scd2.TrackedAttribute("license", scd2.TEXT),
    )


def load_time(load_date: Column | str = "load_date") -> Column:
    c = F.col(load_date) if isinstance(load_date, str) else load_date
    return c.cast("timestamp_ntz")


# ---------------------------------------------------------------- calendar

def date_bounds(clean_listings: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Per load: the earliest and latest review-related date the calendar must cover.

    Covers every cleaned listing row's last review date and every review date of
    the load, including rows later dropped; a load with no such date covers
    only its own day.
    """
    dates = clean_listings.select("load_date", F.col("last_review_date").alias("d")).unionByName(
        clean_reviews.select("load_date", F.col("review_date").alias("d"))
    )
    agg = dates.groupBy("load_date").agg(F.min("d").alias("min_date"), F.max("d").alias("max_date"))
    return agg.select(
        "load_date",
        F.coalesce("min_date", "load_date").alias("min_date"),
        F.coalesce("max_date", "load_date").alias("max_date"),
    )


def merge_ranges(bounds: DataFrame) -> DataFrame:
    """Union of ``[min_date, max_date]`` ranges as disjoint islands.

    One row per load goes in (a table that grows with the number of loads,
    not with the data), so a single ordered window is cheap here.
    """
    w = Window.orderBy("min_date", "max_date")
    prev_end = F.max("max_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = bounds.select("min_date", "max_date", prev_end.alias("_prev_end"))
    starts = marked.withColumn(
        "_island",
        F.sum(F.when(F.col("_prev_end").isNull() | (F.col("min_date") > F.date_add("_prev_end", 1)), 1).otherwise(0)).over(
            w.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return starts.groupBy("_island").agg(F.min("min_date").alias("lo"), F.max("max_date").alias("hi")).drop("_island")


def calendar_rows(days: DataFrame, day_col: str = "full_date", *kept: str) -> DataFrame:
    """Calendar attributes of each day: Monday is 1 and Sunday 7; 6 and 7 are the weekend. Columns ``kept`` stay."""
    d = F.col(day_col)
    dow = (F.weekday(d) + 1).cast("int")
    return days.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int").alias("date_sk"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
        *kept,
    )


def dim_date(bounds: DataFrame) -> DataFrame:
    """Every day lying in at least one load's date bounds, once."""
    islands = merge_ranges(bounds)
    days = islands.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return calendar_rows(days)


def date_sk(d: Column) -> Column:
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


# ---------------------------------------------------------------- room types

def dim_room_type(batches: DataFrame) -> DataFrame:
    """Each room type text of the batches (case-sensitive) with the first load holding it."""
    return batches.groupBy("room_type").agg(F.min("load_date").alias("first_load_date"))


# ---------------------------------------------------------------- hosts

def host_appearances(batches: DataFrame) -> DataFrame:
    """One row per (host, load): the name on the host's last row of that load.

    Aggregated with partial (map-side) aggregation, so a host with a large
    share of all listings sends one row per partition and load.
    """
    return batches.groupBy("host_id", "load_date").agg(F.max_by("host_name", "row_num").alias("host_name")).select(
        "host_id", "load_date", "host_name", load_time().alias("effective_at")
    )


def host_history(batches: DataFrame) -> DataFrame:
    return scd2.fold_history(host_appearances(batches), HOST_KEY, HOST_TRACKED)


def dim_host_scd2(batches: DataFrame) -> DataFrame:
    """Host versions: a new one whenever the display name changes between loads."""
    return scd2.versions_table(host_history(batches), HOST_KEY, HOST_TRACKED)


# ---------------------------------------------------------------- listings

def listing_appearances(batches: DataFrame) -> DataFrame:
    return batches.select(
        F.col("id").alias("listing_id"), "load_date", "name", "latitude", "longitude", "license",
        load_time().alias("effective_at"),
    )


def listing_history(batches: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    return scd2.fold_history(listing_appearances(batches), LISTING_KEY, listing_tracked(config))


def dim_listing_scd2(batches: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Listing versions: a new one when title, position or licence changes."""
    return scd2.versions_table(listing_history(batches, config), LISTING_KEY, listing_tracked(config))


def detect_changes(batches: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each listing of each load labelled new, changed or unchanged, with the changed attributes."""
    ev = scd2.events_table(listing_history(batches, config), LISTING_KEY)
    return ev.select(
        F.to_date("effective_at").alias("load_date"), "listing_id", "change", "changed_attributes"
    )


# ---------------------------------------------------------------- neighbourhoods

def neighbourhood_appearances(batches: DataFrame) -> DataFrame:
    return batches.groupBy(*NEIGHBOURHOOD_KEY).agg(F.min("load_date").alias("load_date")).select(
        *NEIGHBOURHOOD_KEY, load_time().alias("effective_at")
    )


def dim_neighbourhood_scd2(batches: DataFrame) -> DataFrame:
    """Every (neighbourhood, group) pair once, from the load that first held it; never closed."""
    return scd2.insert_only(neighbourhood_appearances(batches), NEIGHBOURHOOD_KEY)


def host_name_change_log(host_versions: DataFrame) -> DataFrame:
    """Each recorded display-name change: when, and the names before and after."""
    w = Window.partitionBy("host_id").orderBy("version")
    return (
        host_versions.select("host_id", "version", "effective_from", F.lag("host_name").over(w).alias("old_name"), "host_name")
        .where(F.col("version") > 1)
        .select("host_id", F.col("effective_from").alias("changed_at"), "old_name", F.col("host_name").alias("new_name"))
    )
