"""Fact tables: daily listing snapshots and review events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rental_warehouse.config import DEFAULT_CONFIG, WarehouseConfig
from rental_warehouse.operators import dimensions, scd2

SNAPSHOT_MEASURES = (
    "minimum_nights", "number_of_reviews", "last_review_date", "reviews_per_month",
    "calculated_host_listings_count", "availability_365", "number_of_reviews_ltm",
    "estimated_revenue_365", "occupancy_rate", "price_tier",
)

SNAPSHOT_COLUMNS = (
    "listing_id", "load_date", "listing_version", "host_id", "host_version", "neighbourhood",
    "neighbourhood_group", "room_type", "price", *SNAPSHOT_MEASURES,
)

#: So many reviews on average are dealt to a task; sorting and counting them takes some 100 MB.
REVIEWS_PER_TASK = 250_000


def snapshot_measures(batches: DataFrame) -> DataFrame:
    """What a snapshot takes from the batch itself."""
    return batches.select(
        F.col("id").alias("listing_id"), "load_date", "host_id", "neighbourhood", "neighbourhood_group",
        "room_type", F.col("price_clean").alias("price"), *SNAPSHOT_MEASURES,
    )


def listing_snapshots(measures: DataFrame, listing_events: DataFrame, host_events: DataFrame) -> DataFrame:
    """One row per listing per load with its measures and the dimension versions in force.

    Versions come from the dimension events keyed by (key, load), so each
    lookup is an equi-join on a unique key: no range join against validity
    intervals is needed.
    """
    lv = listing_events.select("listing_id", F.to_date("effective_at").alias("load_date"),
                               F.col("version").alias("listing_version"))
    hv = host_events.select("host_id", F.to_date("effective_at").alias("load_date"),
                            F.col("version").alias("host_version"))
    joined = measures.join(lv, ["listing_id", "load_date"], "left").join(hv, ["host_id", "load_date"], "left")
    return joined.select(*SNAPSHOT_COLUMNS)


def dealt_snapshots(measures: DataFrame, listing_versions: DataFrame, host_versions: DataFrame) -> DataFrame:
    """The rows of ``listing_snapshots``, dealt by load date and listing so that they can be stored as they are.

    Measures are the wide part, so they are shuffled only once: versions are looked up
    for the keys alone, and meet the measures where those are dealt to.
    """
    lv = listing_versions.select("listing_id", F.to_date("effective_at").alias("load_date"), F.col("version").alias("listing_version"))
    hv = host_versions.select("host_id", F.to_date("effective_at").alias("load_date"), F.col("version").alias("host_version"))
    hosts = measures.select("listing_id", "load_date", "host_id").join(hv, ["host_id", "load_date"]).drop("host_id")
    keys, versions = ("load_date", "listing_id"), ("listing_version", "host_version")
    # Packed into one column, measures take no room in the rows that only bring versions.
    packed = F.struct(*[c for c in SNAPSHOT_COLUMNS if c not in (*keys, *versions)]).alias("_measures")
    rows = measures.select(*keys, packed)
    for found in (lv, hosts):
        rows = rows.unionByName(found, allowMissingColumns=True)
    same = Window.partitionBy(*keys)
    return rows.repartitionByRange(*keys).withColumns({c: F.max(c).over(same) for c in versions}).where(
        "_measures IS NOT NULL").select(*keys, *versions, "_measures.*").select(*SNAPSHOT_COLUMNS)


def fact_listing_snapshots(batches: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    lev = scd2.events_table(dimensions.listing_history(batches, config), dimensions.LISTING_KEY)
    hev = scd2.events_table(dimensions.host_history(batches), dimensions.HOST_KEY)
    return listing_snapshots(snapshot_measures(batches), lev, hev)


def usable_reviews(reviews: DataFrame) -> DataFrame:
    """The reviews, one by one or counted, that name a listing and a real day."""
    return reviews.where(F.col("listing_id").isNotNull() & F.col("review_date").isNotNull())


def review_tasks(reviews: DataFrame) -> int:
    """Into how many tasks reviews, one by one or counted, are dealt so that each sorts and counts them in memory.

    Shuffled reviews take a fraction of the room that they need in memory, so partitions
    merged by their shuffled size would hold too many of them.
    """
    return reviews.count() // REVIEWS_PER_TASK + 1


def review_counts(clean_reviews: DataFrame, by_load: bool = False, tasks: int | None = None) -> DataFrame:
    """Reviews counted per listing, day and load; those without a listing or day count under null.

    Resends and the many reviews of a popular listing collapse here, before any join.
    Few rows of a file are alike, so they are dealt out first: counting them where they
    are read would take memory for almost every row of a large file. Dealt ``by_load``,
    the counts can be stored by load date without another shuffle, by so many ``tasks`` if given.
    """
    rows = clean_reviews.select("listing_id", "review_date", "load_date")
    dealt = (rows.repartitionByRange(*([tasks] if tasks else []), "load_date", "review_date", "listing_id") if by_load
             else rows.repartition("listing_id", "review_date", "load_date"))
    return (
        dealt.groupBy("listing_id", "review_date", "load_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def first_loads(listings: DataFrame) -> DataFrame:
    """The listings that can be loaded, each with the first load that holds it."""
    return listings.where(F.col("id").isNotNull() & F.col("host_id").isNotNull()).groupBy(
        F.col("id").alias("listing_id")).agg(F.min("load_date").alias("first_load"))


def added_review_counts(counts: DataFrame, first_loads: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """How many review fact rows (``added``) loads add, per listing, day and load.

    Reviews count if their listing is known by the time of their load
    (``first_loads``: ``listing_id``, ``first_load``). Per (listing, date), a load adds
    as many rows as its count exceeds the largest count of any earlier load, so the
    stored number is the largest count any single load carried. ``stored`` has that
    number (``listing_id``, ``review_date``, ``rows``) for the loads before these.
    """
    eligible = counts.join(first_loads, "listing_id").where(F.col("first_load") <= F.col("load_date")).select(
        "listing_id", "review_date", "load_date", "rows")
    w = Window.partitionBy("listing_id", "review_date").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    if stored is not None:
        eligible = eligible.unionByName(stored.withColumn("load_date", F.lit(None).cast("date")))  # null sorts first
    added = eligible.select(
        "listing_id", "review_date", "load_date",
        (F.col("rows") - F.coalesce(F.max("rows").over(w), F.lit(0))).alias("added"),
    ).where(F.col("added") > 0)
    if stored is not None:
        added = added.where(F.col("load_date").isNotNull())
    return added


def added_reviews(counts: DataFrame, first_loads: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The review fact rows that loads add: those of ``added_review_counts``, one by one."""
    return review_rows(added_review_counts(counts, first_loads, stored))


def review_rows(added: DataFrame) -> DataFrame:
    """As many review fact rows as ``added`` says."""
    return added.select(
        "listing_id", "review_date", dimensions.date_sk(F.col("review_date")).alias("date_sk"), "load_date",
        F.explode(F.sequence(F.lit(1), F.col("added").cast("int"))).alias("_copy"),
    ).drop("_copy")


def review_fact(clean_reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Each review stored once however often the feeds resend it, over any number of loads.

    A review row counts if its listing id and date are set and the listing appeared in
    its load or an earlier one. ``listings`` may be the feed as it came: which listings
    can be loaded does not depend on cleaning.
    """
    return added_reviews(review_counts(usable_reviews(clean_reviews)), first_loads(listings))


def snapshot_trend(snapshots: DataFrame) -> DataFrame:
    """Each snapshot against the same listing's previous one: price and availability moves."""
    w = Window.partitionBy("listing_id").orderBy("load_date")
    prev = snapshots.select(
        "listing_id", "load_date", "price", "availability_365",
        F.lag("load_date").over(w).alias("prev_load_date"),
        F.lag("price").over(w).alias("prev_price"),
        F.lag("availability_365").over(w).alias("_prev_avail"),
    )
    return prev.select(
        "listing_id", "load_date", "price", "prev_load_date", "prev_price",
        (F.col("price") - F.col("prev_price")).cast("decimal(13,2)").alias("price_change"),
        "availability_365",
        (F.col("availability_365") - F.col("_prev_avail")).cast("int").alias("availability_change"),
    )
