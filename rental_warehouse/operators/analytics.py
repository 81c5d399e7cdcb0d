"""Market reports on the latest load: pricing, neighbourhood demand, hosts.

Segment statistics are aggregated once (partial aggregation on the map side,
so a neighbourhood holding a third of all listings costs no more than any
other) and joined back; adaptive execution broadcasts the per-segment table
when it is small and splits skewed partitions when it is not. No query uses an
unpartitioned window over listing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rental_warehouse.config import DEFAULT_CONFIG, WarehouseConfig

ACTION_EXPAND = "Expand supply - high demand, room to grow"
ACTION_CONSIDER = "Consider adding listings"
ACTION_SATURATED = "Saturated - differentiate or avoid"
ACTION_MONITOR = "Monitor - balanced market"


def pricing_intelligence(batch: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each priced listing against the mean of its (neighbourhood, room type) segment.

    Only listings with a positive price and a neighbourhood take part; segments
    with fewer than ``min_comparables`` of them are dropped. The mean includes
    the listing itself. The percentage difference is computed from the exact
    segment sum (decimal), rounded half away from zero to 2 places, and the
    recommendation reads the rounded value: at or below minus the threshold is
    ``underpriced``, at or above it ``overpriced``, else ``fair``. Sorted by the
    percentage, highest first.
    """
    priced = batch.where((F.col("price_clean") > 0) & F.col("neighbourhood").isNotNull()).select(
        F.col("id").alias("listing_id"), "neighbourhood", "room_type", "price_clean"
    )
    segments = (
        priced.groupBy("neighbourhood", "room_type")
        .agg(F.sum("price_clean").alias("seg_sum"), F.count(F.lit(1)).alias("seg_n"))
        .where(F.col("seg_n") >= config.min_comparables)
    )
    joined = priced.join(segments, ["neighbourhood", "room_type"], "inner")
    # (price - mean) * 100 / mean == (price * n - sum) * 100 / sum, exact up to the
    # final division.
    numer = (F.col("price_clean") * F.col("seg_n") - F.col("seg_sum")).cast("double") * F.lit(100.0)
    pct = F.round(numer / F.col("seg_sum").cast("double"), 2)
    band = config.price_threshold_pct * 100
    out = joined.select(
        "listing_id",
        F.col("price_clean").alias("current_price"),
        (F.col("seg_sum").cast("double") / F.col("seg_n")).alias("market_average"),
        pct.alias("price_difference_pct"),
    ).withColumn(
        "recommendation",
        F.when(F.col("price_difference_pct") <= -band, F.lit("underpriced"))
        .when(F.col("price_difference_pct") >= band, F.lit("overpriced"))
        .otherwise(F.lit("fair")),
    )
    return out.orderBy(F.col("price_difference_pct").desc(), F.col("listing_id"))


def neighbourhood_metrics(batch: DataFrame) -> DataFrame:
    """Supply, review activity and active listings per neighbourhood name.

    Namesakes in different wider areas merge and NULL is a group of its own.
    ``total_reviews`` adds the all-time and last-12-month counts, so recent
    reviews weigh twice by design. The batch holds
    one row per listing, so a plain count is the distinct listing count.
    """
    activity = F.coalesce(F.col("number_of_reviews"), F.lit(0)).cast("bigint") + F.coalesce(
        F.col("number_of_reviews_ltm"), F.lit(0)
    ).cast("bigint")
    agg = batch.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("supply_listings"),
        F.sum(activity).alias("total_reviews"),
        F.count_if(F.coalesce(F.col("availability_365"), F.lit(0)) > 0).alias("active_listings"),
    )
    return agg.select(
        "neighbourhood",
        "supply_listings",
        "total_reviews",
        (F.col("total_reviews") / F.col("supply_listings")).alias("avg_reviews_per_listing"),
        "active_listings",
    )


def with_minmax_scaled(df: DataFrame, cols: list[str], if_constant: Column | None = None) -> DataFrame:
    """Adds ``scaled_<c> = (c - min) * 100 / (max - min)`` over the whole frame for each column.

    The bounds are one global aggregate used as a single struct-valued scalar
    subquery, projected once and read field by field; an empty ``OVER ()``
    window would instead pull every row into one task. A constant column gives
    ``if_constant`` (NULL by default).
    """
    bounds = df.agg(F.struct(*[F.min(c).alias(f"lo_{c}") for c in cols],
                             *[F.max(c).alias(f"hi_{c}") for c in cols])).scalar()
    j = df.withColumn("_bounds", bounds)
    fallback = if_constant if if_constant is not None else F.lit(None).cast("double")
    scaled = {}
    for c in cols:
        lo, hi = F.col(f"_bounds.lo_{c}"), F.col(f"_bounds.hi_{c}")
        span = (hi - lo).cast("double")
        scaled[f"scaled_{c}"] = F.when(span == 0, fallback).otherwise((F.col(c) - lo).cast("double") * F.lit(100.0) / span)
    return j.withColumns(scaled).drop("_bounds")


def market_opportunities(metrics: DataFrame) -> DataFrame:
    """Review demand against listing supply per neighbourhood, with an action.

    Both are min-max scaled to 0..100 across neighbourhoods. The opportunity is
    demand minus supply; the rounded outputs and the action all read the
    unrounded scores. Sorted by opportunity, highest first.
    """
    scored = with_minmax_scaled(metrics, ["total_reviews", "supply_listings"]).select(
        "neighbourhood", F.col("scaled_total_reviews").alias("d"), F.col("scaled_supply_listings").alias("s"))
    d, s = F.col("d"), F.col("s")
    action = (
        F.when((d > 60) & (s < 40), F.lit(ACTION_EXPAND))
        .when((d > 50) & (s < 50), F.lit(ACTION_CONSIDER))
        .when((d < 30) & (s > 70), F.lit(ACTION_SATURATED))
        .otherwise(F.lit(ACTION_MONITOR))
    )
    out = scored.select(
        "neighbourhood",
        F.round(d, 2).alias("demand_score"),
        F.round(s, 2).alias("supply_score"),
        F.round(d - s, 2).alias("opportunity_score"),
        action.alias("recommended_action"),
    )
    return out.orderBy(F.col("opportunity_score").desc_nulls_last(), F.col("neighbourhood").asc_nulls_last())


def rank_by_histogram(df: DataFrame, score: str, rank_col: str = "ranking") -> DataFrame:
    """Competition rank (1 + rows with a strictly higher score) without a global window.

    Scores are first counted per distinct value, then ranked over that small
    table and joined back. Callers pass scores with a bounded number of
    distinct values (rounded to 2 places in a fixed range), which bounds the
    table the window and broadcast see.
    """
    hist = df.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(score, (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias(rank_col))
    return df.join(F.broadcast(ranks), score, "left")


def host_performance(batch: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hosts scored on estimated revenue, review volume and portfolio size.

    Each metric is min-max scaled across hosts (0 when all hosts are equal) and
    the weighted sum is rounded to 2 places. Hosts with the same score share a
    rank. ``host_name`` is the name of the host's last row in the batch, which
    is the name its current dimension version carries (a name change opens a
    version, so the current version always holds the latest name).
    """
    w_rev, w_rev_cnt, w_port = config.host_weights
    per_host = batch.groupBy("host_id").agg(
        F.sum(F.coalesce(F.col("estimated_revenue_365"), F.lit(0))).cast("decimal(22,2)").alias("total_estimated_revenue"),
        F.sum(F.coalesce(F.col("number_of_reviews"), F.lit(0)).cast("bigint")).alias("total_reviews"),
        F.count(F.lit(1)).alias("listing_count"),
        F.max_by("host_name", "row_num").alias("host_name"),
    )
    scaled = with_minmax_scaled(per_host, ["total_estimated_revenue", "total_reviews", "listing_count"], F.lit(0.0))
    rev, rvw, port = (F.col(f"scaled_{c}") for c in ("total_estimated_revenue", "total_reviews", "listing_count"))
    score = F.round(F.lit(w_rev) * rev + F.lit(w_rev_cnt) * rvw + F.lit(w_port) * port, 2)
    scored = scaled.select(
        "host_id",
        "host_name",
        score.alias("performance_score"),
        F.struct("total_estimated_revenue", "total_reviews", "listing_count").alias("key_metrics_breakdown"),
    )
    ranked = rank_by_histogram(scored, "performance_score")
    return ranked.select("host_id", "host_name", "performance_score", "ranking", "key_metrics_breakdown")


def segment_price_history(batches: DataFrame) -> DataFrame:
    """Price level of every (neighbourhood, room type) segment for every load."""
    priced = batches.where(F.col("price_clean") > 0)
    agg = priced.groupBy("load_date", "neighbourhood", "room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("price_clean").alias("_sum"),
        F.min("price_clean").alias("min_price"),
        F.max("price_clean").alias("max_price"),
    )
    return agg.select(
        "load_date", "neighbourhood", "room_type", "listings",
        (F.col("_sum").cast("double") / F.col("listings")).alias("avg_price"), "min_price", "max_price",
    )


def tier_summary(batches: DataFrame) -> DataFrame:
    """Listings, mean occupancy and estimated revenue per price tier for every load."""
    agg = batches.groupBy("load_date", "price_tier").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("occupancy_rate").alias("_occ"),
        F.count("occupancy_rate").alias("_occ_n"),
        F.sum("estimated_revenue_365").cast("decimal(22,2)").alias("total_estimated_revenue"),
    )
    return agg.select(
        "load_date", "price_tier", "listings",
        (F.col("_occ").cast("double") / F.col("_occ_n")).alias("avg_occupancy"), "total_estimated_revenue",
    )


ROOM_TYPE_COLUMNS = (
    ("entire_home", "Entire home/apt"),
    ("private_room", "Private room"),
    ("shared_room", "Shared room"),
    ("hotel_room", "Hotel room"),
)


def room_type_mix(batch: DataFrame) -> DataFrame:
    """Room type counts per wider area; anything but the four named types is ``other``.

    Conditional counts rather than ``pivot``: the columns are fixed, so no
    extra pass to find pivot values is needed.
    """
    named = [F.count_if(F.col("room_type") == F.lit(v)).alias(c) for c, v in ROOM_TYPE_COLUMNS]
    known = F.col("room_type").isin(*[v for _, v in ROOM_TYPE_COLUMNS])
    return batch.groupBy("neighbourhood_group").agg(
        *named, F.count_if(~F.coalesce(known, F.lit(False))).alias("other"), F.count(F.lit(1)).alias("total")
    )


def listing_areas(batches: DataFrame) -> DataFrame:
    """Each listing's wider area and neighbourhood from the latest batch holding it."""
    last = batches.groupBy(F.col("id").alias("listing_id")).agg(
        F.max_by(F.struct("neighbourhood_group", "neighbourhood"), "load_date").alias("_a")
    )
    return last.select("listing_id", "_a.neighbourhood_group", "_a.neighbourhood")


def review_activity_rollup(review_facts: DataFrame, batches: DataFrame) -> DataFrame:
    """Stored reviews per year, rolled up: neighbourhood, wider area, year, total.

    Reviews are counted per (listing, year) before the area lookup, so a listing
    with a huge review history joins as a handful of rows.
    """
    per_listing = review_facts.groupBy("listing_id", F.year("review_date").alias("review_year")).agg(
        F.count(F.lit(1)).alias("_n"))
    located = per_listing.join(listing_areas(batches), "listing_id", "left")
    rolled = located.groupingSets(
        [["neighbourhood_group", "neighbourhood", "review_year"], ["neighbourhood_group", "review_year"],
         ["review_year"], []],
        "neighbourhood_group", "neighbourhood", "review_year",
    ).agg(F.sum("_n").alias("reviews"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 2, 1).when(F.col("_gid") == 6, 2).otherwise(3))
    return rolled.select(
        level.cast("int").alias("grouping_level"), "neighbourhood_group", "neighbourhood", "review_year",
        F.col("reviews").cast("bigint").alias("reviews"),
    )


def review_counts(review_facts: DataFrame) -> DataFrame:
    """Stored reviews and the latest review date per listing."""
    return review_facts.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("stored_reviews"), F.max("review_date").alias("observed_last_review"))


def top_listings_by_reviews(batch: DataFrame, review_facts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most reviewed listings of each neighbourhood, ties kept.

    Ranks are computed on the per-neighbourhood histogram of review counts (one
    row per distinct count), so a neighbourhood with a third of all listings
    sorts its distinct counts, not its listings; the kept (neighbourhood, count)
    cut-offs are then joined back.
    """
    listings = batch.where(F.col("neighbourhood").isNotNull()).select(
        "neighbourhood", F.col("id").alias("listing_id"))
    counted = listings.join(review_counts(review_facts).select("listing_id", "stored_reviews"), "listing_id", "left").select(
        "neighbourhood", "listing_id", F.coalesce("stored_reviews", F.lit(0)).cast("bigint").alias("review_count"))
    hist = counted.groupBy("neighbourhood", "review_count").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("neighbourhood").orderBy(F.col("review_count").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = hist.select(
        "neighbourhood", "review_count",
        (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias("rank"),
    ).where(F.col("rank") <= top)
    return counted.join(ranks, ["neighbourhood", "review_count"], "inner").select(
        "neighbourhood", "listing_id", "review_count", "rank")


def listing_review_reconciliation(batch: DataFrame, review_facts: DataFrame) -> DataFrame:
    """Declared review count and last review date against the stored reviews."""
    j = batch.select(
        F.col("id").alias("listing_id"), F.col("number_of_reviews").alias("declared_reviews"),
        F.col("last_review_date").alias("declared_last_review"),
    ).join(review_counts(review_facts), "listing_id", "left")
    stored = F.coalesce("stored_reviews", F.lit(0)).cast("bigint")
    return j.select(
        "listing_id", "declared_reviews", stored.alias("stored_reviews"), "declared_last_review",
        "observed_last_review",
        F.coalesce(F.col("declared_reviews") == stored, F.lit(False)).alias("counts_match"),
        F.coalesce(F.col("declared_last_review") == F.col("observed_last_review"), F.lit(False)).alias("dates_match"),
    )


def license_compliance(batch: DataFrame) -> DataFrame:
    """Per neighbourhood: listings without licence, exempt, pending, or sharing a licence.

    A licence is shared when its text (case ignored) is held by two or more
    listings anywhere in the batch. Holders are counted per licence with a
    partially aggregated ``groupBy`` and joined back.
    """
    lic = F.lower(F.col("license"))
    base = batch.select("neighbourhood", F.col("id").alias("listing_id"), "license", lic.alias("_lic"))
    # Only real licences are looked up: the few other texts are held by a large share of all rows.
    real = F.coalesce(~F.col("_lic").isin("exempt", "pending"), F.lit(False))
    holders = base.where(real).groupBy("_lic").agg(F.count_distinct("listing_id").alias("_holders"))
    j = base.where(real).join(holders, "_lic").unionByName(base.where(~real).withColumn("_holders", F.lit(0).cast("bigint")))
    missing = F.col("license").isNull()
    exempt = F.col("_lic") == "exempt"
    pending = F.col("_lic") == "pending"
    shared = ~missing & ~exempt & ~pending & (F.col("_holders") >= 2)
    return j.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(missing).alias("missing"),
        F.count_if(F.coalesce(exempt, F.lit(False))).alias("exempt"),
        F.count_if(F.coalesce(pending, F.lit(False))).alias("pending"),
        F.count_if(F.coalesce(shared, F.lit(False))).alias("shared"),
    )


def host_performance_history(batches: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Host scores and ranks for every load, scored as in ``host_performance``
    but scaled and ranked within each load.

    Bounds are one row per load (broadcast: the table grows with the number of
    loads only); ranks come from per-load histograms of rounded scores joined
    back on (load, score).
    """
    w_rev, w_rvw, w_port = config.host_weights
    metrics = ["total_estimated_revenue", "total_reviews", "listing_count"]
    per_host = batches.groupBy("load_date", "host_id").agg(
        F.sum(F.coalesce(F.col("estimated_revenue_365"), F.lit(0))).cast("decimal(22,2)").alias("total_estimated_revenue"),
        F.sum(F.coalesce(F.col("number_of_reviews"), F.lit(0)).cast("bigint")).alias("total_reviews"),
        F.count(F.lit(1)).alias("listing_count"),
        F.max_by("host_name", "row_num").alias("host_name"),
    )
    bounds = per_host.groupBy("load_date").agg(*[F.min(c).alias(f"_lo_{c}") for c in metrics],
                                               *[F.max(c).alias(f"_hi_{c}") for c in metrics])
    j = per_host.join(F.broadcast(bounds), "load_date")

    def scaled(c):
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        span = (hi - lo).cast("double")
        return F.when(span == 0, F.lit(0.0)).otherwise((F.col(c) - lo).cast("double") * F.lit(100.0) / span)

    score = F.round(F.lit(w_rev) * scaled(metrics[0]) + F.lit(w_rvw) * scaled(metrics[1])
                    + F.lit(w_port) * scaled(metrics[2]), 2)
    scored = j.select("load_date", "host_id", "host_name", score.alias("performance_score"),
                      F.struct(*metrics).alias("key_metrics_breakdown"))
    hist = scored.groupBy("load_date", "performance_score").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("load_date").orderBy(F.col("performance_score").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = hist.select("load_date", "performance_score",
                        (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias("ranking"))
    return scored.join(ranks, ["load_date", "performance_score"]).select(
        "load_date", "host_id", "host_name", "performance_score", "ranking", "key_metrics_breakdown")
