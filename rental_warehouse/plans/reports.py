"""Report jobs over the feeds in a data folder.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
caller decides whether to show, write or collect it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_warehouse.operators import activity, analytics, cleaning, compare, dimensions, facts, intake, market, sketches, timeline
from rental_warehouse.session import run_dir
from rental_warehouse.sources import feeds

#: The columns that describe a listing. Prices, counts and other measures move daily.
DESCRIBING_COLUMNS = ("id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "latitude", "longitude", "room_type", "license")


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.latest_batch(feeds.listing_feed(spark, data_dir))


def pricing_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings priced under, at or over their segment mean in the latest load."""
    return analytics.pricing_intelligence(latest_batch(spark, data_dir))


def neighbourhood_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply and review activity per neighbourhood in the latest load."""
    return analytics.neighbourhood_metrics(latest_batch(spark, data_dir))


def market_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand against supply per neighbourhood in the latest load, with an action."""
    return analytics.market_opportunities(neighbourhood_metrics(spark, data_dir))


def host_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts of the latest load scored and ranked."""
    return analytics.host_performance(latest_batch(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing row cleaned, with price, revenue, occupancy and tier."""
    return cleaning.clean_listings(feeds.listing_feed(spark, data_dir))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row with a parsed review date."""
    return cleaning.clean_reviews(feeds.review_feed(spark, data_dir))


def loadable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One loadable row per listing and load."""
    return cleaning.batches(feeds.listing_feed(spark, data_dir))


def _all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.batches(feeds.listing_feed(spark, data_dir))


def _review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.review_fact(cleaning.clean_reviews(feeds.review_feed(spark, data_dir)), feeds.listing_feed(spark, data_dir))


def segment_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment price levels for every load, for trend dashboards."""
    return analytics.segment_price_history(_all_batches(spark, data_dir))


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.tier_summary(_all_batches(spark, data_dir))


def room_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.room_type_mix(latest_batch(spark, data_dir))


def review_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.review_activity_rollup(_review_facts(spark, data_dir), _all_batches(spark, data_dir))


def top_listings_by_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_listings_by_reviews(latest_batch(spark, data_dir), _review_facts(spark, data_dir))


def listing_review_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.listing_review_reconciliation(latest_batch(spark, data_dir), _review_facts(spark, data_dir))


def license_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.license_compliance(latest_batch(spark, data_dir))


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    lf = feeds.listing_feed(spark, data_dir)
    return activity.listing_churn(cleaning.batches(lf), activity.load_sequence(lf))


def late_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    rf = feeds.review_feed(spark, data_dir)
    return activity.late_review_profile(cleaning.clean_reviews(rf), activity.load_sequence(rf))


def listing_active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.listing_active_periods(cleaning.clean_reviews(feeds.review_feed(spark, data_dir)))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    from rental_warehouse.operators import geo

    return geo.geo_grid_density(latest_batch(spark, data_dir))


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    from rental_warehouse.operators import geo

    return geo.nearby_competitors(latest_batch(spark, data_dir))


def cross_listed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    from rental_warehouse.operators import geo

    return geo.cross_listed_duplicates(latest_batch(spark, data_dir))


def market_area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from rental_warehouse.operators import geo

    return geo.market_area_clusters(latest_batch(spark, data_dir))


def price_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from rental_warehouse.operators import sketches

    return sketches.price_percentiles_approx(latest_batch(spark, data_dir))


def distinct_reviewed_listings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    from rental_warehouse.operators import sketches

    return sketches.distinct_reviewed_listings_approx(cleaning.clean_reviews(feeds.review_feed(spark, data_dir)))


def review_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    from rental_warehouse.operators import sketches

    return sketches.review_heavy_hitters(feeds.review_feed(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    from rental_warehouse.operators import sketches

    return sketches.price_outliers(latest_batch(spark, data_dir))


def operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    from rental_warehouse.operators import graph

    return graph.operator_groups(latest_batch(spark, data_dir))


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from rental_warehouse.operators import model

    return model.price_model(latest_batch(spark, data_dir))


def host_performance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host scores and ranks for every load, to follow hosts over time."""
    return analytics.host_performance_history(_all_batches(spark, data_dir))


def neighbourhood_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price trend per neighbourhood from listings that stay from load to load."""
    return market.neighbourhood_price_index(
        _all_batches(spark, data_dir), feeds.listing_feed(spark, data_dir).select("load_date").distinct())


def review_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against declared review rates of the latest load's listings."""
    return market.review_velocity(latest_batch(spark, data_dir), _review_facts(spark, data_dir))


def snapshot_as_of(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2025, 6, 7)) -> DataFrame:
    """Listings as they were known on a past day."""
    return market.snapshot_as_of(_all_batches(spark, data_dir), day)


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each neighbourhood's listings in the latest load are in few hands."""
    return market.host_concentration(latest_batch(spark, data_dir))


def load_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every delivered row of each load went."""
    listings, reviews, batches = feeds.listing_feed(spark, data_dir), feeds.review_feed(spark, data_dir), _all_batches(spark, data_dir)
    return intake.load_row_accounting(listings, cleaning.clean_reviews(reviews), batches, _review_facts(spark, data_dir))


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and distinct values per column and load, to catch broken feeds."""
    return intake.feed_profile(feeds.listing_feed(spark, data_dir))


def listing_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings of each first-review year still draw reviews later."""
    return activity.listing_cohort_retention(_review_facts(spark, data_dir))


def review_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which listing attributes go with more guest reviews in the latest load."""
    return market.review_drivers(latest_batch(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews expected per neighbourhood in the 28 days after the latest load, to show where demand is heading."""
    batches = _all_batches(spark, data_dir)
    latest = feeds.listing_feed(spark, data_dir).agg(F.max("load_date")).scalar()
    return market.demand_forecast(_review_facts(spark, data_dir), batches, latest)


def delivery_diff(spark: SparkSession, data_dir: str, before: dt.date | None = None, after: dt.date | None = None) -> DataFrame:
    """Rows that one of two listings deliveries holds more often than the other; by default the two latest."""
    feed = feeds.listing_feed(spark, data_dir)
    if before is None or after is None:
        # One small row for each load.
        latest = [r[0] for r in feed.select("load_date").distinct().orderBy(F.desc("load_date")).limit(2).collect()]
        after = after or max(latest, default=None)
        before = before or min(latest, default=None)
    return compare.row_differences(*[feed.where(F.col("load_date") == F.lit(d)).select(*DESCRIBING_COLUMNS) for d in (before, after)])


def price_at_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored review with the price that its listing had at the time."""
    batches = _all_batches(spark, data_dir)
    prices = batches.select(F.col("id").alias("listing_id"), F.col("load_date").alias("snapshot_date"), F.col("price_clean").alias("price"))
    reviews = facts.added_review_counts(
        facts.review_counts(facts.usable_reviews(cleaning.clean_reviews(feeds.review_feed(spark, data_dir)))), facts.first_loads(feeds.listing_feed(spark, data_dir)))
    return timeline.price_at_review(reviews, prices)


def listing_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which title, host and host name each listing had, and from when to when."""
    batches = _all_batches(spark, data_dir)
    return timeline.listing_timeline(batches, dimensions.dim_listing_scd2(batches), dimensions.dim_host_scd2(batches))


def listings_reviewed_in_both_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated listings with reviews in both of two years, from summaries stored for each load."""
    made = sketches.reviewed_listing_sketches(cleaning.clean_reviews(feeds.review_feed(spark, data_dir)))
    folder = run_dir(spark, "reviewed-listings")
    made.write.partitionBy("load_date").parquet(folder)
    return sketches.reviewed_in_both_years(spark.read.schema(made.schema).parquet(folder))


def neighbourhood_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhoods that the source renamed between two loads."""
    return market.neighbourhood_renames(_all_batches(spark, data_dir))


def review_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each calendar month compares with the trend, for each wider area."""
    batches = _all_batches(spark, data_dir)
    return market.review_seasonality(_review_facts(spark, data_dir), batches)
