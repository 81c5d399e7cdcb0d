"""What each load delivered: where every row went, and how full each column was."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rental_warehouse.functions.text import strip_ws


def load_row_accounting(listing_feed: DataFrame, clean_reviews: DataFrame, batches: DataFrame, review_facts: DataFrame) -> DataFrame:
    """Every delivered row of each load in exactly one of its counts, so that no loss goes unnoticed.

    Listing rows are loaded, superseded by a later row of the same listing, or lack
    a key. Review rows are stored, already stored, of a listing not seen so far, or
    unusable. Reviews are counted per listing before the look-up of listings.
    """
    unkeyed = F.col("id").isNull() | F.col("host_id").isNull()
    delivered = listing_feed.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("listing_rows"), F.count_if(unkeyed).alias("listings_unkeyed"))
    loaded = batches.groupBy("load_date").agg(F.count(F.lit(1)).alias("listings_loaded"))

    first_seen = batches.groupBy(F.col("id").alias("listing_id")).agg(F.min("load_date").alias("first_load"))
    per_listing = clean_reviews.groupBy("load_date", "listing_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("listing_id").isNotNull() & F.col("review_date").isNotNull()).alias("usable"))
    unseen = F.col("first_load").isNull() | (F.col("first_load") > F.col("load_date"))
    reviews = per_listing.join(first_seen, "listing_id", "left").groupBy("load_date").agg(
        F.sum("rows").alias("review_rows"), F.sum(F.col("rows") - F.col("usable")).alias("reviews_unusable"),
        F.sum(F.when(unseen, F.col("usable")).otherwise(0)).alias("reviews_unknown_listing"))
    stored = review_facts.groupBy("load_date").agg(F.count(F.lit(1)).alias("reviews_stored"))

    # One row per load from here on.
    n = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint")
    return delivered.join(loaded, "load_date", "left").join(reviews, "load_date", "full").join(stored, "load_date", "left").select(
        "load_date", n("listing_rows").alias("listing_rows"), n("listings_loaded").alias("listings_loaded"),
        (n("listing_rows") - n("listings_loaded") - n("listings_unkeyed")).alias("listings_superseded"),
        n("listings_unkeyed").alias("listings_unkeyed"), n("review_rows").alias("review_rows"),
        n("reviews_stored").alias("reviews_stored"),
        (n("review_rows") - n("reviews_stored") - n("reviews_unknown_listing") - n("reviews_unusable")).alias("reviews_already_stored"),
        n("reviews_unknown_listing").alias("reviews_unknown_listing"), n("reviews_unusable").alias("reviews_unusable"))


def feed_profile(listing_feed: DataFrame) -> DataFrame:
    """Missing and distinct values of every column of each load, beside the missing share of the load before.

    A value is missing if it is NULL, NaN, or text of white space only. Equal values
    are counted together before the loads are summed up, so frequent ones cost little.
    """
    columns = [c for c in listing_feed.columns if c not in ("load_date", "row_num")]
    kinds = dict(listing_feed.dtypes)

    def present(name: str):
        value = F.col(name)
        if kinds[name] in ("double", "float"):
            return F.when(~F.isnan(value), (value + 0.0).cast("string"))  # -0.0 equals 0.0
        return F.when(strip_ws(value) != "", value) if kinds[name] == "string" else value.cast("string")

    cells = listing_feed.select("load_date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), present(c).alias("value")) for c in columns])).alias("cell")).select("load_date", "cell.*")
    values = cells.groupBy("load_date", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    profile = values.groupBy("load_date", "column_name").agg(
        F.sum("rows").alias("total_rows"), F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("missing"),
        F.count("value").alias("distinct_values")).withColumn("missing_share", F.col("missing") / F.col("total_rows"))
    before = F.lag("missing_share").over(Window.partitionBy("column_name").orderBy("load_date"))
    return profile.select("load_date", "column_name", "total_rows", "missing", "missing_share",
                          before.alias("previous_missing_share"), "distinct_values")
