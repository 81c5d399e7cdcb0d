"""Data-quality checks, per load.

Each check is one aggregate grouped by ``load_date``; the listing checks share
one scan and one aggregation pass (``listing_checks``), the review checks
another. Joins between the two feeds are made on pre-aggregated
``(load_date, id)`` counts, so a listing that draws a large share of the
reviews adds one row to the join, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_warehouse.config import DEFAULT_CONFIG, WarehouseConfig
from rental_warehouse.functions.parse import parse_iso_date, parse_price
from rental_warehouse.functions.text import strip_ws


def _outside(col: Column, lo: float, hi: float) -> Column:
    """True when a non-NULL value lies outside the inclusive bounds; NULL breaks nothing."""
    return F.coalesce(~col.between(lo, hi), F.lit(False))


def range_violation(config: WarehouseConfig = DEFAULT_CONFIG, price: Column | None = None) -> Column:
    """A listing row with a price, position or availability outside its bounds. ``price`` can give the parsed price."""
    price = parse_price("price") if price is None else price
    return (
        _outside(price, config.price_min, config.price_max)
        | _outside(F.col("latitude"), config.latitude_min, config.latitude_max)
        | _outside(F.col("longitude"), config.longitude_min, config.longitude_max)
        | _outside(F.col("availability_365"), config.availability_min, config.availability_max)
    )


def incomplete_listing() -> Column:
    return F.col("id").isNull() | F.col("host_id").isNull() | F.col("room_type").isNull()


def valid_listing(config: WarehouseConfig = DEFAULT_CONFIG) -> Column:
    """Complete, with coordinates and availability NULL or in range (price ignored)."""
    return (
        ~incomplete_listing()
        & ~_outside(F.col("latitude"), config.latitude_min, config.latitude_max)
        & ~_outside(F.col("longitude"), config.longitude_min, config.longitude_max)
        & ~_outside(F.col("availability_365"), config.availability_min, config.availability_max)
    )


def listing_checks(listing_feed: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """All per-load listing counts in one pass: rows, distinct ids, incomplete,
    range violations and valid rows."""
    return listing_feed.withColumn("_price", parse_price("price")).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("id").alias("distinct_id"),
        F.count_if(incomplete_listing()).alias("incomplete_count"),
        F.count_if(range_violation(config, F.col("_price"))).alias("violations"),
        F.count_if(valid_listing(config)).alias("valid_listings"),
    )


def listings_unique_id(listing_feed: DataFrame) -> DataFrame:
    """Per load: rows against distinct non-NULL ids; a NULL or repeated id fails."""
    agg = listing_feed.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct("id").alias("distinct_id")
    )
    return agg.withColumn("pass", (F.col("total_rows") == 0) | (F.col("total_rows") == F.col("distinct_id")))


def listings_completeness(listing_feed: DataFrame) -> DataFrame:
    """Per load: rows missing id, host_id or room_type (empty text is not missing)."""
    agg = listing_feed.groupBy("load_date").agg(F.count_if(incomplete_listing()).alias("incomplete_count"))
    return agg.withColumn("pass", F.col("incomplete_count") == 0)


def listings_range(listing_feed: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per load: rows with a value outside its bounds; unparseable prices pass."""
    agg = listing_feed.groupBy("load_date").agg(F.count_if(range_violation(config)).alias("violations"))
    return agg.withColumn("pass", F.col("violations") == 0)


def valid_listings(listing_feed: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    return listing_feed.groupBy("load_date").agg(F.count_if(valid_listing(config)).alias("valid_listings"))


def _with_review_date(review_feed: DataFrame) -> DataFrame:
    if "review_date" in review_feed.columns:
        return review_feed
    return review_feed.withColumn("review_date", parse_iso_date("date"))


def review_checks(review_feed: DataFrame) -> DataFrame:
    """Per load: rows, distinct (listing, date) pairs with NULL as a value, incomplete rows.

    Reviews that are counted already, in a column ``rows``, have one row for each pair.
    """
    r = _with_review_date(review_feed)
    if "rows" in r.columns:
        incomplete = F.col("listing_id").isNull() | F.col("review_date").isNull()
        return r.groupBy("load_date").agg(
            F.sum("rows").alias("total_rows"), F.count(F.lit(1)).alias("distinct_pairs"),
            F.coalesce(F.sum(F.when(incomplete, F.col("rows"))), F.lit(0)).alias("incomplete_count"))
    # The pair is wrapped in a struct so that NULL parts still count as a pair.
    return r.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.struct("listing_id", "review_date")).alias("distinct_pairs"),
        F.count_if(F.col("listing_id").isNull() | F.col("review_date").isNull()).alias("incomplete_count"),
    )


def reviews_unique_listing_date(review_feed: DataFrame) -> DataFrame:
    agg = review_checks(review_feed).select("load_date", "total_rows", "distinct_pairs")
    return agg.withColumn("pass", F.col("total_rows") == F.col("distinct_pairs"))


def reviews_completeness(review_feed: DataFrame) -> DataFrame:
    r = _with_review_date(review_feed)
    agg = r.groupBy("load_date").agg(
        F.count_if(F.col("listing_id").isNull() | F.col("review_date").isNull()).alias("incomplete_count")
    )
    return agg.withColumn("pass", F.col("incomplete_count") == 0)


def _listing_id_counts(listing_feed: DataFrame) -> DataFrame:
    return (
        listing_feed.where(F.col("id").isNotNull())
        .groupBy("load_date", F.col("id").alias("listing_id"))
        .agg(F.count(F.lit(1)).alias("listing_rows"))
    )


def review_listing_matches(review_feed: DataFrame, listing_feed: DataFrame) -> DataFrame:
    """Per (load, named listing id): review rows, complete review rows and the
    listing rows of the same load with that id (NULL when none).

    Both sides are aggregated to one row per (load, id) before the join, so a
    listing that draws a large share of the reviews joins as one row.
    """
    r = _with_review_date(review_feed)
    rows = F.col("rows") if "rows" in r.columns else F.lit(1)
    per_id = r.where(F.col("listing_id").isNotNull()).groupBy("load_date", "listing_id").agg(
        F.coalesce(F.sum(F.when(F.col("review_date").isNotNull(), rows)), F.lit(0)).alias("complete_rows"))
    return per_id.join(_listing_id_counts(listing_feed), ["load_date", "listing_id"], "left")


def _per_review_load(review_feed: DataFrame, matches: DataFrame) -> DataFrame:
    per_load = matches.groupBy("load_date").agg(
        F.count_if(F.col("listing_rows").isNull()).alias("orphan_listing_id_count"),
        F.coalesce(F.sum(F.col("complete_rows") * F.col("listing_rows")), F.lit(0)).cast("bigint").alias("valid_reviews"),
    )
    loads = review_feed.select("load_date").distinct()
    z = F.lit(0).cast("bigint")
    return loads.join(per_load, "load_date", "left").select(
        "load_date",
        F.coalesce("orphan_listing_id_count", z).alias("orphan_listing_id_count"),
        F.coalesce("valid_reviews", z).alias("valid_reviews"),
    )


def referential_integrity(review_feed: DataFrame, listing_feed: DataFrame) -> DataFrame:
    """Per review load: distinct listing ids its reviews name that the same load's
    listing rows lack. Ids are counted, not rows."""
    out = _per_review_load(review_feed, review_listing_matches(review_feed, listing_feed))
    return out.select("load_date", "orphan_listing_id_count").withColumn("pass", F.col("orphan_listing_id_count") == 0)


def valid_reviews(review_feed: DataFrame, listing_feed: DataFrame) -> DataFrame:
    """Per review load: complete review rows times the listing rows of the same
    load with that id. A listing id present twice counts its reviews twice, by
    design, so the figure stays comparable across loads with repeated ids."""
    return _per_review_load(review_feed, review_listing_matches(review_feed, listing_feed)).select(
        "load_date", "valid_reviews")


def staging_row_counts(listing_feed: DataFrame, review_feed: DataFrame) -> DataFrame:
    """Rows delivered per load in each feed; a load missing from one feed gets 0 there."""
    lc = listing_feed.groupBy("load_date").agg(F.count(F.lit(1)).alias("total_listings"))
    rc = review_feed.groupBy("load_date").agg(F.count(F.lit(1)).alias("total_reviews"))
    return lc.join(rc, "load_date", "full").select(
        "load_date",
        F.coalesce("total_listings", F.lit(0)).alias("total_listings"),
        F.coalesce("total_reviews", F.lit(0)).alias("total_reviews"),
    )


def dq_history(listing_feed: DataFrame, review_feed: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per load with the main quality counts and an overall verdict.

    The verdict requires unique ids, complete listings, no range violations,
    unique review pairs, complete reviews and no orphan ids; a check with no
    rows for a load passes.
    """
    lc = listing_checks(listing_feed, config)
    rc = review_checks(review_feed)
    matched = _per_review_load(review_feed, review_listing_matches(review_feed, listing_feed))
    both = (
        lc.join(rc.withColumnRenamed("total_rows", "review_rows").withColumnRenamed("incomplete_count", "incomplete_reviews"),
                "load_date", "full")
        .join(matched, "load_date", "left")
    )
    z = F.lit(0)
    lrows = F.coalesce("total_rows", z)
    ok = (
        ((lrows == 0) | (lrows == F.coalesce("distinct_id", z)))
        & (F.coalesce("incomplete_count", z) == 0)
        & (F.coalesce("violations", z) == 0)
        & (F.coalesce("review_rows", z) == F.coalesce("distinct_pairs", z))
        & (F.coalesce("incomplete_reviews", z) == 0)
        & (F.coalesce("orphan_listing_id_count", z) == 0)
    )
    return both.select(
        "load_date",
        lrows.cast("bigint").alias("total_listings"),
        F.coalesce("valid_listings", z).cast("bigint").alias("valid_listings"),
        F.coalesce("review_rows", z).cast("bigint").alias("total_reviews"),
        F.coalesce("valid_reviews", z).cast("bigint").alias("valid_reviews"),
        F.coalesce("violations", z).cast("bigint").alias("range_violations"),
        F.coalesce("incomplete_reviews", z).cast("bigint").alias("incomplete_reviews"),
        F.coalesce("orphan_listing_id_count", z).cast("bigint").alias("orphan_listing_ids"),
        ok.alias("overall_pass"),
    )


QUARANTINE_RULES = (
    "missing_id", "missing_host_id", "missing_room_type", "price_unparseable", "price_out_of_range",
    "latitude_out_of_range", "longitude_out_of_range", "availability_out_of_range",
)


def quarantine_reasons(config: WarehouseConfig = DEFAULT_CONFIG) -> Column:
    """The names of the rules a listing row breaks, in rule order."""
    price = parse_price("price")
    trimmed = strip_ws("price")
    rules = {
        "missing_id": F.col("id").isNull(),
        "missing_host_id": F.col("host_id").isNull(),
        "missing_room_type": F.col("room_type").isNull(),
        "price_unparseable": F.col("price").isNotNull() & (trimmed != "") & price.isNull(),
        "price_out_of_range": _outside(price, config.price_min, config.price_max),
        "latitude_out_of_range": _outside(F.col("latitude"), config.latitude_min, config.latitude_max),
        "longitude_out_of_range": _outside(F.col("longitude"), config.longitude_min, config.longitude_max),
        "availability_out_of_range": _outside(F.col("availability_365"), config.availability_min, config.availability_max),
    }
    return F.array_compact(F.array(*[F.when(rules[n], F.lit(n)) for n in QUARANTINE_RULES]))


def quarantine_rows(listing_feed: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Listing rows breaking at least one rule, with the rules they break."""
    out = listing_feed.select("load_date", "row_num", "id", quarantine_reasons(config).alias("reasons"))
    return out.where(F.size("reasons") > 0)


def _schema_check(columns: list[str], required: tuple[str, ...], lacking: Sequence[str]) -> tuple[list[str], bool]:
    present = {c.strip().lower() for c in columns} - {c.lower() for c in lacking}
    missing = [r for r in required if r.lower() not in present]
    return missing, not missing


def dq_reports(listings: DataFrame, reviews: DataFrame, config: WarehouseConfig = DEFAULT_CONFIG,
               lacking_listing_columns: Sequence[str] = (), lacking_review_columns: Sequence[str] = ()) -> DataFrame:
    """The quality report of every load, one row per load date.

    ``{load_date, run_ts, overall_pass, checks: [{name, pass, message, details}], summary}``
    with the eight checks in report order; ``run_ts`` is the load's start
    (midnight UTC of its date), so reports are reproducible. Counting is one
    aggregate per feed grouped by load date plus the two joins on
    pre-aggregated ids that ``dq_history`` uses. Files that lacked a column were
    padded when they were read; the ``lacking`` names let the checks see that.
    """
    l_missing, l_ok = _schema_check(listings.columns, config.required_listing_columns, lacking_listing_columns)
    r_missing, r_ok = _schema_check(reviews.columns, config.required_review_columns, lacking_review_columns)
    lc = listing_checks(listings, config)
    rc = review_checks(reviews).withColumnsRenamed({"total_rows": "review_rows", "incomplete_count": "incomplete_reviews"})
    matched = _per_review_load(reviews, review_listing_matches(reviews, listings)).withColumnRenamed(
        "orphan_listing_id_count", "orphans")
    one = lc.join(rc, "load_date", "full").join(matched, "load_date", "left")
    z = F.lit(0).cast("bigint")
    one = one.select("load_date", *[F.coalesce(c, z).alias(c) for c in (
        "total_rows", "distinct_id", "incomplete_count", "violations", "valid_listings", "review_rows",
        "distinct_pairs", "incomplete_reviews", "orphans", "valid_reviews")])

    def check(name, passed, message, **details):
        fields = {
            "required": F.lit(None).cast("array<string>"), "missing": F.lit(None).cast("array<string>"),
            "total_rows": F.lit(None).cast("bigint"), "distinct_id": F.lit(None).cast("bigint"),
            "incomplete_count": F.lit(None).cast("bigint"), "violations": F.lit(None).cast("bigint"),
            "distinct_pairs": F.lit(None).cast("bigint"), "orphan_listing_id_count": F.lit(None).cast("bigint"),
        }
        fields.update(details)
        return F.struct(F.lit(name).alias("name"), passed.alias("pass"), message.alias("message"),
                        F.struct(*[v.alias(k) for k, v in fields.items()]).alias("details"))

    def arr(values):
        return F.array(*[F.lit(v) for v in values]).cast("array<string>")

    n, d = F.col("total_rows"), F.col("distinct_id")
    inc, vio = F.col("incomplete_count"), F.col("violations")
    rrows, pairs, rinc, orph = F.col("review_rows"), F.col("distinct_pairs"), F.col("incomplete_reviews"), F.col("orphans")
    checks = [
        check("listings_schema", F.lit(l_ok),
              F.lit("Required columns present" if l_ok else f"Missing columns: {l_missing}"),
              required=arr(config.required_listing_columns), missing=arr(l_missing)),
        check("listings_unique_id", (n == 0) | (n == d),
              F.when((n == 0) | (n == d), F.lit("No duplicate listing ids"))
              .otherwise(F.format_string("Duplicate ids: %d rows, %d distinct", n, d)),
              total_rows=n, distinct_id=d),
        check("listings_completeness", inc == 0,
              F.when(inc == 0, F.lit("Required fields non-null"))
              .otherwise(F.format_string("Rows with missing id/host_id/room_type: %d", inc)),
              incomplete_count=inc),
        check("listings_range", vio == 0,
              F.when(vio == 0, F.lit("Price/lat/lon/availability in valid range"))
              .otherwise(F.format_string("Rows with range violations: %d", vio)),
              violations=vio),
        check("reviews_schema", F.lit(r_ok),
              F.lit("Required columns present" if r_ok else f"Missing: {r_missing}"),
              required=arr(config.required_review_columns), missing=arr(r_missing)),
        check("reviews_unique_listing_date", rrows == pairs,
              F.when(rrows == pairs, F.lit("No duplicate (listing_id, date)"))
              .otherwise(F.format_string("Duplicates: %d rows, %d distinct (listing_id, date)", rrows, pairs)),
              total_rows=rrows, distinct_pairs=pairs),
        check("reviews_completeness", rinc == 0,
              F.when(rinc == 0, F.lit("listing_id and date non-null"))
              .otherwise(F.format_string("Rows with null: %d", rinc)),
              incomplete_count=rinc),
        check("referential_integrity", orph == 0,
              F.when(orph == 0, F.lit("All review listing_ids exist in listings"))
              .otherwise(F.format_string("Orphan listing_ids in reviews: %d", orph)),
              orphan_listing_id_count=orph),
    ]
    arr_checks = F.array(*checks)
    return one.select(
        "load_date",
        F.date_format(F.col("load_date").cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("run_ts"),
        F.forall(arr_checks, lambda c: c["pass"]).alias("overall_pass"),
        arr_checks.alias("checks"),
        F.struct(
            n.alias("total_listings"), "valid_listings", rrows.alias("total_reviews"),
            F.col("valid_reviews").cast("bigint").alias("valid_reviews"),
        ).alias("summary"),
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Saved quality reports, one row for each load: ``load_date`` and ``report``, whatever fields it has."""
    return spark.read.option("singleVariantColumn", "report").json(folder).withColumn("load_date", F.col("load_date").cast("date"))


def check_trend(reports: DataFrame) -> DataFrame:
    """For each check of each saved report: whether it passed, and for how many reports it has been failing.

    Reports may lack checks or have more of them. A report without a check neither ends
    nor lengthens that check's run of failures.
    """
    checks = reports.select("load_date", F.explode(F.variant_get("report", "$.checks", "array<struct<name string, pass boolean>>")).alias("check"))
    passed = F.coalesce("check.pass", F.lit(False))
    by_check = Window.partitionBy("check_name").orderBy("load_date")  # one row for each load
    runs = checks.select("load_date", F.col("check.name").alias("check_name"), passed.alias("pass")).withColumn(
        "_run", F.count_if("pass").over(by_check))
    failures = F.count_if(~F.col("pass")).over(Window.partitionBy("check_name", "_run").orderBy("load_date"))
    return runs.select("load_date", "check_name", "pass", failures.cast("int").alias("failures_in_a_row"))
