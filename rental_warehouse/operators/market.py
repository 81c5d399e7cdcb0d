"""Market reports: price index, review velocity, past snapshots, host concentration, drivers of reviews, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rental_warehouse.operators import dimensions
from rental_warehouse.operators.analytics import listing_areas


def neighbourhood_price_index(batches: DataFrame, load_dates: DataFrame) -> DataFrame:
    """A chained index of nightly prices: 100 in the first load of each neighbourhood.

    From one load to the next it moves by the geometric mean of the price ratios
    of listings that both loads have in the neighbourhood, so arrivals and
    departures do not move it. Prices outside (0, 100000] do not count.
    ``load_dates`` has one row for each load of the feed.
    """
    before = load_dates.select("load_date", F.lag("load_date").over(Window.orderBy("load_date")).alias("last_load"))
    priced = batches.where("neighbourhood IS NOT NULL AND price_clean > 0 AND price_clean <= 100000").select(
        "load_date", "neighbourhood", "id", F.log(F.col("price_clean").cast("double")).alias("price"))
    earlier = priced.select(F.col("load_date").alias("last_load"), "neighbourhood", "id", F.col("price").alias("last_price"))
    moves = (priced.join(F.broadcast(before), "load_date").join(earlier, ["last_load", "neighbourhood", "id"], "left")
             .groupBy("load_date", "neighbourhood")
             .agg(F.count("last_price").alias("matched_listings"), F.avg(F.col("price") - F.col("last_price")).alias("move")))
    so_far = Window.partitionBy("neighbourhood").orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moves.select("load_date", "neighbourhood", "matched_listings",
                        (F.exp(F.sum(F.coalesce("move", F.lit(0.0))).over(so_far)) * 100).alias("price_index"))


def review_velocity(batch: DataFrame, review_facts: DataFrame) -> DataFrame:
    """Stored reviews per 30 days of each listing of a batch, beside the monthly rate that the source declares.

    Days run from the first stored review to the load, both included, and are at least 30.
    """
    stored = review_facts.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"), F.min("review_date").alias("first_review"))
    count = F.coalesce("n", F.lit(0))
    days = F.greatest(F.date_diff("load_date", "first_review") + 1, F.lit(30))
    rate = F.coalesce(count * 30.0 / days, F.lit(0.0))
    declared = F.col("reviews_per_month")
    return batch.join(stored, F.col("id") == F.col("listing_id"), "left").select(
        F.col("id").alias("listing_id"), count.alias("stored_reviews"), "first_review", rate.alias("reviews_per_30_days"),
        declared.alias("declared_per_month"), F.when(declared != 0, rate / declared).alias("observed_to_declared"))


def snapshot_as_of(batches: DataFrame, day: dt.date) -> DataFrame:
    """The last snapshot of each listing up to ``day``, with what was known of listing and host after that day's load."""
    known = batches.where(F.col("load_date") <= F.lit(day))
    last = known.groupBy(F.col("id").alias("listing_id")).agg(F.max_by(
        F.struct(F.col("load_date").alias("snapshot_date"), "host_id", "neighbourhood", "room_type",
                 F.col("price_clean").alias("price"), "availability_365"), "load_date").alias("s")).select("listing_id", "s.*")
    listings = dimensions.dim_listing_scd2(known).where("is_current").select(
        "listing_id", F.col("version").alias("listing_version"), "name", "license")
    hosts = dimensions.dim_host_scd2(known).where("is_current").select("host_id", F.col("version").alias("host_version"), "host_name")
    return last.join(listings, "listing_id", "left").join(hosts, "host_id", "left").select(
        "listing_id", "snapshot_date", "listing_version", "name", "license", "host_id", "host_version", "host_name",
        "neighbourhood", "room_type", "price", "availability_365")


def host_concentration(batch: DataFrame) -> DataFrame:
    """How far the listings of each neighbourhood are in few hands.

    ``concentration`` is the sum of the squared shares of its hosts: 1 if one has
    all. Listings are counted per host before anything is joined.
    """
    here = batch.groupBy("neighbourhood", "host_id").agg(F.count(F.lit(1)).alias("n"))
    everywhere = here.groupBy("host_id").agg(F.sum("n").alias("total"))
    return here.join(everywhere, "host_id").groupBy("neighbourhood").agg(
        F.sum("n").alias("listings"), F.count(F.lit(1)).alias("hosts"),
        F.sum(F.when(F.col("total") >= 2, F.col("n")).otherwise(0)).alias("multi_host_listings"),
        F.max("n").alias("largest_host_listings"),
        (F.sum(F.col("n").cast("double") * F.col("n")) / F.sum("n") / F.sum("n")).alias("concentration"))


def review_drivers(batch: DataFrame) -> DataFrame:
    """Which attributes of a listing go with more reviews in the last 12 months.

    Spearman's rank correlation of each factor with ``number_of_reviews_ltm``
    over the listings that have both; equal values share the mean of their
    ranks. It is NULL if either side has fewer than two different values.
    Listings are first counted by pair of values, so ranking sees each distinct
    value once and a host with a third of all listings is a few rows.
    """
    reviews = F.col("number_of_reviews_ltm").alias("y")
    factors = {
        "price": F.when(F.col("price_clean") > 0, F.col("price_clean")),
        "minimum_nights": F.col("minimum_nights"),
        "availability_365": F.col("availability_365"),
        "entire_home": F.coalesce(F.col("room_type") == "Entire home/apt", F.lit(False)).cast("int"),
    }
    own = batch.select(reviews, F.explode(F.array(*[
        F.struct(F.lit(name).alias("factor"), value.cast("double").alias("x")) for name, value in factors.items()])).alias("f"))
    own = own.groupBy("f.factor", "f.x", "y").agg(F.count(F.lit(1)).alias("n"))
    hosts = batch.groupBy("host_id", reviews).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("host_listings").alias("factor"), F.sum("n").over(Window.partitionBy("host_id")).cast("double").alias("x"), "y", "n")
    pairs = own.unionByName(hosts).where("x IS NOT NULL AND y IS NOT NULL").groupBy("factor", "x", "y").agg(F.sum("n").alias("n"))

    def ranks(side: str) -> DataFrame:
        """The mean rank of each value less the mean of all ranks."""
        up_to, everything = F.sum("n").over(Window.partitionBy("factor").orderBy(side)), F.sum("n").over(Window.partitionBy("factor"))
        return pairs.groupBy("factor", side).agg(F.sum("n").alias("n")).select(
            "factor", side, (up_to - (F.col("n") + everything) / 2).alias(f"rank_{side}"))

    def total(a: str, b: str) -> Column:
        return F.sum(F.col("n") * F.col(f"rank_{a}") * F.col(f"rank_{b}"))

    spread = F.sqrt(total("x", "x")) * F.sqrt(total("y", "y"))
    found = pairs.join(ranks("x"), ["factor", "x"]).join(ranks("y"), ["factor", "y"]).groupBy("factor").agg(
        F.sum("n").alias("listings"), F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), total("x", "y") / spread))).alias("correlation"))
    names = batch.sparkSession.createDataFrame([(name,) for name in (*factors, "host_listings")], "factor string")
    return names.join(found, "factor", "left").select("factor", F.coalesce("listings", F.lit(0)).alias("listings"), "correlation")


def demand_forecast(review_facts: DataFrame, batches: DataFrame, day: Column, days: int = 28) -> DataFrame:
    """Reviews that each neighbourhood will draw in the ``days`` after ``day``.

    The reviews of the whole market change by as many as they did between the last
    two periods, and each neighbourhood keeps its share of these two. No forecast
    is below 0. ``backtest_forecast`` predicts the newest period, whose count is
    ``recent_reviews``, from the two before it. Every neighbourhood with a review
    up to ``day`` has a row. Reviews are counted per listing before the join.
    """
    periods_ago = F.floor(F.date_diff(day, "review_date") / days)
    per_listing = review_facts.where(F.col("review_date") <= day).groupBy(
        "listing_id", F.least(periods_ago, F.lit(3)).alias("ago")).agg(F.count(F.lit(1)).alias("n"))
    counts = per_listing.join(listing_areas(batches), "listing_id").where("neighbourhood IS NOT NULL").groupBy("neighbourhood").agg(
        *[F.sum(F.when(F.col("ago") == k, F.col("n")).otherwise(0)).alias(f"ago_{k}") for k in range(3)])
    market = Window.partitionBy()  # one row per neighbourhood

    def following(newer: str, older: str) -> Column:
        new, old = F.sum(newer).over(market), F.sum(older).over(market)
        share = (F.col(newer) + F.col(older)) / F.nullif(new + old, F.lit(0))
        return F.coalesce(F.greatest(2 * new - old, F.lit(0)) * share, F.lit(0.0))

    return counts.select("neighbourhood", F.col("ago_0").alias("recent_reviews"),
                         following("ago_1", "ago_2").alias("backtest_forecast"), following("ago_0", "ago_1").alias("forecast"))


def neighbourhood_renames(batches: DataFrame) -> DataFrame:
    """Neighbourhood names that ended with one load and whose listings mostly go by a new name in the next.

    Names are the same whatever their case. ``batches`` has the loadable listings of all loads.
    """
    rows = batches.where("neighbourhood IS NOT NULL").select("load_date", "id", "neighbourhood", F.lower("neighbourhood").alias("name"))
    spellings = rows.groupBy("name", "load_date", "neighbourhood").agg(F.count(F.lit(1)).alias("n"))
    shown = spellings.groupBy("name", "load_date").agg(F.min_by("neighbourhood", F.struct(-F.col("n"), "neighbourhood")).alias("shown"))
    first = F.min("load_date").over(Window.partitionBy("name"))
    last = F.max("load_date").over(Window.partitionBy("name"))
    names = shown.select("name", "load_date", "shown", (F.col("load_date") == first).alias("starts"), (F.col("load_date") == last).alias("ends"))
    # One row for each load.
    loads = batches.select("load_date").distinct().select("load_date", F.lead("load_date").over(Window.orderBy("load_date")).alias("next"))

    old = rows.join(names.where("ends").select("name", "load_date", F.col("shown").alias("old_neighbourhood")), ["name", "load_date"]).join(
        loads, "load_date").select("id", F.col("next").alias("load_date"), "old_neighbourhood")
    new = rows.join(names.where("starts").select("name", "load_date", F.col("shown").alias("new_neighbourhood")), ["name", "load_date"], "left")
    moves = old.join(new, ["id", "load_date"]).groupBy("old_neighbourhood", "load_date", "new_neighbourhood").agg(F.count(F.lit(1)).alias("moved_listings"))
    continuing = F.sum("moved_listings").over(Window.partitionBy("old_neighbourhood", "load_date"))
    return moves.withColumn("continuing_listings", continuing).where(
        "new_neighbourhood IS NOT NULL AND 2 * moved_listings > continuing_listings").select(
        "old_neighbourhood", "new_neighbourhood", F.col("load_date").alias("renamed_on"), "continuing_listings", "moved_listings")


def review_seasonality(review_facts: DataFrame, batches: DataFrame) -> DataFrame:
    """How busy each calendar month is in each wider area, against a trend of twelve months around it.

    A listing belongs to the area of its latest load. The month of the latest load is not
    complete and is left out, as are months too close to either end to have a trend.
    """
    areas = listing_areas(batches).select("listing_id", "neighbourhood_group")
    end = batches.agg(F.trunc(F.max("load_date"), "month")).scalar()
    month = F.trunc("review_date", "month")
    # Counted by listing first, so that a busy listing is one row for each month in the join.
    counts = review_facts.where(month < end).groupBy("listing_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n")).join(
        areas.where("neighbourhood_group IS NOT NULL"), "listing_id").groupBy("neighbourhood_group", "month").agg(F.sum("n").alias("n"))
    every = counts.groupBy("neighbourhood_group").agg(F.explode(F.sequence(F.min("month"), F.add_months(end, -1), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = every.join(counts, ["neighbourhood_group", "month"], "left").select("neighbourhood_group", "month", F.coalesce("n", F.lit(0)).alias("n"))
    months = Window.partitionBy("neighbourhood_group").orderBy("month")
    trend = (F.lag("n", 6).over(months) + F.lead("n", 6).over(months) + 2 * F.sum("n").over(months.rowsBetween(-5, 5))) / 24
    return filled.withColumn("trend", trend).where("trend IS NOT NULL").groupBy("neighbourhood_group", F.month("month").alias("month")).agg(
        F.sum("n").alias("reviews"), F.try_divide(F.sum("n"), F.nullif(F.sum("trend"), F.lit(0))).alias("seasonal_index"))
