"""Market reports on hand-built loads with expected values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rental_warehouse.operators import cleaning, market
from rental_warehouse.plans import reports

from .fixtures import listings_df

D1, D2, D3 = (dt.date(2025, 1, d) for d in (1, 2, 3))


def _batches(spark):
    row = lambda day, n, i, host, price, nb="A", **more: dict(
        load_date=day, row_num=n, id=i, host_id=host, host_name=more.pop("host_name", f"h{host}"), name=f"Flat {i}", neighbourhood=nb,
        room_type="Private room", price=price, availability_365=10, **more)
    return cleaning.batches(listings_df(spark, [
        row(D1, 1, 1, 7, "$100"), row(D1, 2, 2, 7, "$50"), row(D1, 3, 3, 8, "$10", None),
        row(D2, 4, 1, 7, "$200"), row(D2, 5, 2, 7, "$100"), row(D2, 6, 4, 9, "$900"), row(D2, 7, 5, 9, "ask"),
        row(D3, 8, 1, 7, "$100", host_name="new"), row(D3, 9, 4, 9, "$900"), row(D3, 10, 6, 7, "$5", "B"), row(D3, 11, 3, 8, "$10", None),
    ]))


def test_price_index_follows_listings_that_stay(spark):
    loads = spark.createDataFrame([(d,) for d in (D1, D2, D3)], "load_date date")
    got = {(r.load_date, r.neighbourhood): (r.matched_listings, r.price_index)
           for r in market.neighbourhood_price_index(_batches(spark), loads).collect()}
    assert got == {(D1, "A"): (0, 100.0), (D2, "A"): (2, pytest.approx(200.0)),
                   (D3, "A"): (2, pytest.approx(200 * 0.5 ** 0.5)), (D3, "B"): (0, 100.0)}


def test_host_concentration(spark):
    got = {r.neighbourhood: tuple(r)[1:] for r in market.host_concentration(_batches(spark).where("load_date = '2025-01-03'")).collect()}
    assert got == {"A": (2, 2, 1, 1, 0.5), "B": (1, 1, 1, 1, 1.0), None: (1, 1, 0, 1, 1.0)}


def test_snapshot_as_of_ignores_later_loads(spark):
    got = {r.listing_id: (r.snapshot_date, r.host_name, r.host_version, int(r.price or 0)) for r in market.snapshot_as_of(_batches(spark), D2).collect()}
    assert got == {1: (D2, "h7", 1, 200), 2: (D2, "h7", 1, 100), 3: (D1, "h8", 1, 10), 4: (D2, "h9", 1, 900), 5: (D2, "h9", 1, 0)}


def test_review_velocity(spark):
    batch = _batches(spark).where("load_date = '2025-01-03' AND id IN (1, 4)").withColumn(
        "reviews_per_month", F.lit(2.0))
    facts = spark.createDataFrame([(1, dt.date(2024, 11, 5)), (1, D1), (1, D1), (99, D1)], "listing_id bigint, review_date date")
    got = {r.listing_id: tuple(r)[1:] for r in market.review_velocity(batch, facts).collect()}
    assert got == {1: (3, dt.date(2024, 11, 5), 1.5, 2.0, 0.75), 4: (0, None, 0.0, 2.0, 0.0)}


def test_review_drivers(spark):
    ddl = "host_id bigint, room_type string, price_clean decimal(12,2), minimum_nights int, availability_365 int, number_of_reviews_ltm int"
    row = lambda host, price, nights, free, reviews, home="Private room": (host, home, price and Decimal(price), nights, free, reviews)
    batch = spark.createDataFrame([
        row(1, 10, 5, None, 1), row(1, 20, 5, None, 2), row(2, 30, 5, 7, 3, "Entire home/apt"), row(3, None, 5, None, 4, None),
        row(3, -1, 5, None, None)], ddl)
    got = {r.factor: (r.listings, r.correlation) for r in market.review_drivers(batch).collect()}
    # Ranks of host sizes 2, 2, 1, 2 are 3, 3, 1, 3; those of home types 0, 0, 1, 0 are 2, 2, 4, 2.
    assert got == {"price": (3, pytest.approx(1.0)), "minimum_nights": (4, None), "availability_365": (1, None),
                   "host_listings": (4, pytest.approx(-1 / 15 ** 0.5)), "entire_home": (4, pytest.approx(1 / 15 ** 0.5))}
    assert {tuple(r)[1:] for r in market.review_drivers(batch.limit(0)).collect()} == {(0, None)}


def test_forecast_follows_the_market_and_the_shares(spark):
    batches = spark.createDataFrame([(1, D1, "g", "A"), (2, D1, "g", "B"), (3, D1, "g", None), (4, D1, "g", "old")],
                                    "id bigint, load_date date, neighbourhood_group string, neighbourhood string")
    # Reviews by listing and days before D1: periods of 28 days start at 0, 28 and 56.
    counts = {(1, 0): 3, (1, 27): 3, (1, 28): 2, (1, 83): 1, (2, 5): 2, (2, 55): 2, (2, 56): 1, (3, 1): 50, (4, 900): 1, (1, -1): 9}
    rows = [(i, D1 - dt.timedelta(ago)) for (i, ago), n in counts.items() for _ in range(n)]
    facts = spark.createDataFrame(rows, "listing_id bigint, review_date date")
    got = {r.neighbourhood: tuple(r)[1:] for r in market.demand_forecast(facts, batches, F.lit(D1)).collect()}
    # Totals are 8, 4 and 2, so 12 come next and 6 were due before; A has 8 of the last 12 and had 3 of 6.
    assert got == {"A": (6, pytest.approx(3), pytest.approx(8)), "B": (2, pytest.approx(3), pytest.approx(4)), "old": (0, 0.0, 0.0)}
    assert market.demand_forecast(facts.limit(0), batches, F.lit(D1)).count() == 0


def test_forecast_beats_the_mean_of_the_year_before(spark, sf001):
    batches = reports._all_batches(spark, sf001)
    day = batches.agg(F.max("load_date")).first()[0]
    areas = batches.groupBy(F.col("id").alias("listing_id")).agg(F.max_by("neighbourhood", "load_date").alias("neighbourhood"))
    year = reports._review_facts(spark, sf001).where(F.date_diff(F.lit(day), "review_date").between(28, 391)).join(
        areas, "listing_id").groupBy("neighbourhood").agg((F.count(F.lit(1)) / 13).alias("mean"))
    errors = reports.demand_forecast(spark, sf001).join(year, "neighbourhood", "left").agg(
        F.sum(F.abs(F.col("recent_reviews") - F.col("backtest_forecast"))).alias("ours"),
        F.sum(F.abs(F.col("recent_reviews") - F.coalesce("mean", F.lit(0)))).alias("mean")).first()
    assert errors.ours < errors.mean / 2
