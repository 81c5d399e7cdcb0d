"""Distribution summaries: quantiles, distinct counts, heavy hitters, outliers.

All are aggregates with map-side partial aggregation (quantile sketches,
HyperLogLog++ registers, per-value counts), so a hot segment or listing costs a
fixed-size buffer per task rather than one task holding its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_percentiles_approx(batch: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of positive prices per (neighbourhood, room type).

    Spark's quantile sketch answers within ``listings / accuracy`` ranks of the
    exact value, and exactly for small segments; the count is exact.
    """
    priced = batch.where(F.col("price_clean") > 0)
    agg = priced.groupBy("neighbourhood", "room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("price_clean", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "neighbourhood", "room_type", "listings",
        *[F.col("_q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(("p25", "p50", "p75"))],
    )


def distinct_reviewed_listings_approx(clean_reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listings reviewed per year (HyperLogLog++, relative
    standard deviation ``rsd``); resent rows change nothing."""
    dated = clean_reviews.where(F.col("listing_id").isNotNull() & F.col("review_date").isNotNull())
    return dated.groupBy(F.year("review_date").alias("review_year")).agg(
        F.approx_count_distinct("listing_id", rsd).alias("approx_listings"))


def review_heavy_hitters(review_feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Listings drawing at least ``share`` of all review rows.

    Counts per listing are exact (partially aggregated on the map side, so a
    listing with a tenth of all rows is summed per task first); the threshold is
    a scalar subquery over the total.
    """
    named = review_feed.where(F.col("listing_id").isNotNull())
    total = named.agg(F.count(F.lit(1))).scalar()
    counts = named.groupBy("listing_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)


def price_outliers(batch: DataFrame, min_listings: int = 4, fence: float = 1.5) -> DataFrame:
    """Listings priced beyond ``fence`` interquartile ranges outside their segment's quartiles.

    Quartiles interpolate linearly between sorted prices (Spark's exact
    ``percentile``, which aggregates per distinct price on the map side).
    """
    priced = batch.where((F.col("price_clean") > 0) & F.col("neighbourhood").isNotNull()).select(
        F.col("id").alias("listing_id"), "neighbourhood", "room_type", F.col("price_clean").alias("price"))
    seg = priced.groupBy("neighbourhood", "room_type").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile(F.col("price").cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias("_q"),
    ).where(F.col("_n") >= min_listings).select("neighbourhood", "room_type", F.col("_q")[0].alias("q1"),
                                                 F.col("_q")[1].alias("q3"))
    j = priced.join(seg, ["neighbourhood", "room_type"])
    iqr = F.col("q3") - F.col("q1")
    low = F.col("price") < F.col("q1") - F.lit(fence) * iqr
    high = F.col("price") > F.col("q3") + F.lit(fence) * iqr
    return j.where(low | high).select(
        "listing_id", "neighbourhood", "room_type", "price", "q1", "q3",
        F.when(low, F.lit("low")).otherwise(F.lit("high")).alias("direction"),
    )


#: Hash values that a theta sketch keeps, as a power of two. The error of a common part is
#: about 0.6 % of the listings in either set.
THETA_SIZE = 15


def reviewed_listing_sketches(clean_reviews: DataFrame) -> DataFrame:
    """For each load and year of review, a sketch of the listings reviewed. A load needs only its own reviews."""
    return clean_reviews.where("listing_id IS NOT NULL AND review_date IS NOT NULL").groupBy(
        "load_date", F.year("review_date").alias("year")).agg(F.theta_sketch_agg("listing_id", THETA_SIZE).alias("listings"))


def reviewed_in_both_years(sketches: DataFrame) -> DataFrame:
    """Estimated listings with reviews in both of two years, for every pair of years, from the sketches of all loads.

    The sketches of a year are united first, so what pairs up is one row for each year.
    """
    years = sketches.groupBy("year").agg(F.theta_union_agg("listings", THETA_SIZE).alias("listings"))
    first, second = years.alias("first"), years.alias("second")
    return first.join(second, F.col("first.year") < F.col("second.year")).select(
        F.col("first.year").alias("first_year"), F.col("second.year").alias("second_year"),
        F.theta_sketch_estimate(F.theta_intersection("first.listings", "second.listings")).cast("bigint").alias("approx_listings"))
