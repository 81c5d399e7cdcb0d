"""Reports on hand-built batches with expected values worked out by hand."""

import datetime as dt
from decimal import Decimal

from rental_warehouse.operators import activity, analytics

BATCH_DDL = ("id bigint, host_id bigint, host_name string, row_num bigint, neighbourhood string, room_type string, "
             "price_clean decimal(12,2), number_of_reviews int, estimated_revenue_365 decimal(12,2), license string")


def _batch(spark, rows):
    """Listings of one load; each row names only the columns that matter to the test."""
    names = [f.split()[0] for f in BATCH_DDL.split(", ")]
    base = dict.fromkeys(names) | {"neighbourhood": "A", "room_type": "Private room"}
    full = [base | {"id": n, "row_num": n} | row for n, row in enumerate(rows, 1)]
    return spark.createDataFrame([tuple(r[c] for c in names) for r in full], BATCH_DDL)


def test_price_recommendation_at_its_limits(spark):
    # Segment A has mean 100; B has two listings only; unpriced and free listings take no part.
    prices = ["85.00", "85.01", "100.00", "114.99", "115.00"]
    rows = [{"price_clean": Decimal(p)} for p in prices]
    rows += [{"price_clean": Decimal(50), "neighbourhood": "B"}] * 2
    rows += [{"price_clean": None}, {"price_clean": Decimal(0)}, {"price_clean": Decimal(9), "neighbourhood": None}]
    got = analytics.pricing_intelligence(_batch(spark, rows)).collect()
    assert [(r.listing_id, r.price_difference_pct, r.recommendation) for r in got] == [
        (5, 15.0, "overpriced"), (4, 14.99, "fair"), (3, 0.0, "fair"), (2, -14.99, "fair"), (1, -15.0, "underpriced")]
    assert {r.market_average for r in got} == {100.0}


def test_market_actions_at_their_thresholds(spark):
    # Reviews and listings run from 0 to 100, so the scaled scores equal the counts.
    areas = {"low": (0, 0), "high": (100, 100), "expand": (61, 39), "at 60": (60, 39), "at 40": (61, 40), "at 50": (51, 50),
             "saturated": (29, 71), "at 30": (30, 71), "at 70": (29, 70)}
    metrics = spark.createDataFrame([(k, *v) for k, v in areas.items()], "neighbourhood string, total_reviews bigint, supply_listings bigint")
    got = {r.neighbourhood: r for r in analytics.market_opportunities(metrics).collect()}
    assert {k: r.recommended_action for k, r in got.items()} == {
        "low": analytics.ACTION_MONITOR, "high": analytics.ACTION_MONITOR, "expand": analytics.ACTION_EXPAND,
        "at 60": analytics.ACTION_CONSIDER, "at 40": analytics.ACTION_CONSIDER, "at 50": analytics.ACTION_MONITOR,
        "saturated": analytics.ACTION_SATURATED, "at 30": analytics.ACTION_MONITOR, "at 70": analytics.ACTION_MONITOR}
    assert (got["expand"].demand_score, got["expand"].supply_score, got["expand"].opportunity_score) == (61.0, 39.0, 22.0)


def test_equal_neighbourhoods_have_no_scores(spark):
    metrics = spark.createDataFrame([("A", 5, 3), ("B", 5, 3)], "neighbourhood string, total_reviews bigint, supply_listings bigint")
    got = analytics.market_opportunities(metrics).collect()
    assert [tuple(r) for r in got] == [(n, None, None, None, analytics.ACTION_MONITOR) for n in "AB"]


def test_hosts_with_equal_scores_share_a_rank(spark):
    # Every host has one listing, so that part of the score is 0. Revenue and reviews weigh 0.4 each.
    host = lambda i, revenue, reviews: {"host_id": i, "host_name": f"h{i}", "number_of_reviews": reviews,
                                         "estimated_revenue_365": None if revenue is None else Decimal(revenue)}
    batch = _batch(spark, [host(1, 100, 10), host(2, 100, 0), host(3, 0, 10), host(4, None, None), host(5, 50, 0)])
    got = {r.host_id: (r.performance_score, r.ranking) for r in analytics.host_performance(batch).collect()}
    assert got == {1: (80.0, 1), 2: (40.0, 2), 3: (40.0, 2), 5: (20.0, 4), 4: (0.0, 5)}


def test_shared_licences(spark):
    # Made-up licence numbers: one is shared across neighbourhoods and written in two ways.
    rows = [("A", "RN-1"), ("B", "rn-1"), ("A", "RN-2"), ("A", None), ("A", "Exempt"), ("A", "exempt"), ("B", "pending"), ("B", None)]
    got = {r.neighbourhood: tuple(r)[1:] for r in analytics.license_compliance(
        _batch(spark, [{"neighbourhood": n, "license": text} for n, text in rows])).collect()}
    assert got == {"A": (5, 1, 2, 0, 1), "B": (3, 1, 0, 1, 1)}


def test_active_periods_end_after_90_days(spark):
    first = dt.date(2024, 1, 1)
    days = [0, 0, 90, 181]  # a gap of 90 days goes on, one of 91 ends the period
    rows = [(1, first + dt.timedelta(d)) for d in days] + [(2, first), (None, first), (3, None)]
    got = sorted(map(tuple, activity.listing_active_periods(
        spark.createDataFrame(rows, "listing_id bigint, review_date date")).collect()))
    assert got == [(1, first, first + dt.timedelta(90), 2), (1, first + dt.timedelta(181), first + dt.timedelta(181), 1), (2, first, first, 1)]


def test_churn_over_three_loads(spark):
    d = [dt.date(2025, 1, i) for i in (1, 2, 3)]
    batches = spark.createDataFrame([(1, d[0]), (2, d[0]), (1, d[1]), (3, d[1]), (1, d[2]), (2, d[2])], "id bigint, load_date date")
    got = {r.load_date: tuple(r)[1:] for r in activity.listing_churn(batches, activity.load_sequence(batches)).collect()}
    assert got == {d[0]: (2, 0, 0, 0), d[1]: (1, 0, 1, 1), d[2]: (0, 1, 1, 1)}


def test_late_reviews_are_judged_by_the_load_before(spark):
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 10)
    rows = [(d1, dt.date(2020, 1, 1)), (d2, d1), (d2, dt.date(2024, 12, 31)), (d2, dt.date(2025, 1, 11)), (d2, None)]
    reviews = spark.createDataFrame(rows, "load_date date, review_date date")
    got = {r.load_date: tuple(r)[1:] for r in activity.late_review_profile(reviews, activity.load_sequence(reviews)).collect()}
    assert got == {d1: (1, 1, 0, None, 0), d2: (4, 3, 1, 10, 1)}
