"""Listing and review activity over time: churn, late arrivals, active periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def load_sequence(feed: DataFrame) -> DataFrame:
    """Each load date with its position and the previous load date.

    One row per load: the table grows with the number of loads, not the data,
    so the single ordered window here is cheap.
    """
    w = Window.orderBy("load_date")
    return feed.select("load_date").distinct().select(
        "load_date", F.row_number().over(w).alias("load_no"), F.lag("load_date").over(w).alias("prev_load_date"))


def listing_churn(batches: DataFrame, loads: DataFrame) -> DataFrame:
    """Per load: listings new, returning, continuing, or dropped since the previous load."""
    seq = F.broadcast(loads.select("load_date", "load_no"))
    app = batches.select(F.col("id").alias("listing_id"), "load_date").distinct().join(seq, "load_date")
    w = Window.partitionBy("listing_id").orderBy("load_no")
    marked = app.select(
        "listing_id", "load_no",
        F.lag("load_no").over(w).alias("_prev"),
        F.lead("load_no").over(w).alias("_next"),
    )
    status = (F.when(F.col("_prev").isNull(), "new").when(F.col("_prev") == F.col("load_no") - 1, "continuing")
              .otherwise("returning"))
    present = marked.groupBy("load_no").agg(
        F.count_if(status == "new").alias("new_listings"),
        F.count_if(status == "returning").alias("returning_listings"),
        F.count_if(status == "continuing").alias("continuing_listings"),
    )
    # A listing not in the next load is dropped there (if there is a next load).
    dropped = marked.where(F.col("_next").isNull() | (F.col("_next") != F.col("load_no") + 1)).groupBy(
        (F.col("load_no") + 1).alias("load_no")).agg(F.count(F.lit(1)).alias("dropped_listings"))
    z = F.lit(0).cast("bigint")
    out = seq.join(present, "load_no", "left").join(dropped, "load_no", "left")
    return out.select(
        "load_date",
        F.coalesce("new_listings", z).alias("new_listings"),
        F.coalesce("returning_listings", z).alias("returning_listings"),
        F.coalesce("continuing_listings", z).alias("continuing_listings"),
        F.coalesce("dropped_listings", z).alias("dropped_listings"),
    )


def late_review_profile(clean_reviews: DataFrame, loads: DataFrame) -> DataFrame:
    """Per load: rows, dated rows, rows dated before the previous load and the worst
    delay, and rows dated after their own load."""
    j = clean_reviews.join(F.broadcast(loads.select("load_date", "prev_load_date")), "load_date")
    dated = F.col("review_date").isNotNull()
    late = dated & F.col("prev_load_date").isNotNull() & (F.col("review_date") < F.col("prev_load_date"))
    return j.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(dated).alias("dated_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff("load_date", "review_date"))).cast("int").alias("max_lag_days"),
        F.count_if(dated & (F.col("review_date") > F.col("load_date"))).alias("future_rows"),
    )


def listing_active_periods(clean_reviews: DataFrame, gap_days: int = 90) -> DataFrame:
    """Each listing's review days split into periods at gaps longer than ``gap_days``.

    Works on distinct (listing, day) pairs, so a listing's partition holds at
    most one row per calendar day however many reviews it draws.
    """
    days = clean_reviews.where(F.col("listing_id").isNotNull() & F.col("review_date").isNotNull()).select(
        "listing_id", "review_date").distinct()
    w = Window.partitionBy("listing_id").orderBy("review_date")
    starts = days.withColumn(
        "_start", F.coalesce(F.datediff("review_date", F.lag("review_date").over(w)) > gap_days, F.lit(True)).cast("int"))
    periods = starts.withColumn("_period", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return periods.groupBy("listing_id", "_period").agg(
        F.min("review_date").alias("period_start"), F.max("review_date").alias("period_end"),
        F.count(F.lit(1)).alias("review_days"),
    ).drop("_period")


def listing_cohort_retention(review_facts: DataFrame) -> DataFrame:
    """Listings by the year of their first review: how many still draw reviews in each later year."""
    years = review_facts.groupBy("listing_id", F.year("review_date").alias("review_year")).agg(F.count(F.lit(1)).alias("reviews"))
    first = F.min("review_year").over(Window.partitionBy("listing_id"))
    active = years.withColumn("cohort_year", first).groupBy("cohort_year", "review_year").agg(F.count(F.lit(1)).alias("active_listings"))
    # Every listing is active in its cohort's own year, which therefore holds the cohort's size.
    size = F.max(F.when(F.col("review_year") == F.col("cohort_year"), F.col("active_listings"))).over(Window.partitionBy("cohort_year"))
    return active.withColumn("cohort_listings", size).select(
        "cohort_year", "review_year", "cohort_listings", "active_listings",
        (F.col("active_listings") / F.col("cohort_listings")).alias("retention"))
