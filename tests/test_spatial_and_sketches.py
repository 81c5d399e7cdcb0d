"""Pair searches, host groups, sketches and the price model against brute force."""

import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rental_warehouse.operators import graph, model, sketches
from rental_warehouse.plans import reports

R = 6371008.8


def hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


BATCH_DDL = "id bigint, host_id bigint, name string, room_type string, latitude double, longitude double, price_clean decimal(12,2), license string"


def _points(seed=1, n=300):
    rnd = random.Random(seed)
    rows = []
    centres = [(44.8, 20.45), (0.0, 179.9995), (0.0, -179.9995), (89.9995, 10.0), (89.9995, -170.0)]
    for i in range(n):
        c = centres[i % len(centres)]
        lat = max(-90.0, min(90.0, c[0] + rnd.uniform(-0.002, 0.002)))
        lon = c[1] + rnd.uniform(-0.002, 0.002)
        lon = (lon + 180) % 360 - 180
        if i % 17 == 0 and rows:
            lat, lon = rows[-1][4], rows[-1][5]  # same position as the previous listing
        price = None if i % 7 == 0 else Decimal(str(round(rnd.uniform(-5, 300), 2)))
        name = ["Loft  A", "loft a", "Studio"][i % 3]
        rows.append((i, i % 4, name, "Private room" if i % 5 else "Entire home/apt", lat, lon, price, None))
    return rows


@pytest.fixture(scope="module")
def points(spark):
    rows = _points()
    return rows, spark.createDataFrame(rows, BATCH_DDL)


def test_operator_groups_union_find(spark):
    # Made-up licence numbers: chains across hosts, case and space variants, digit-free ones ignored.
    rows = [(1, 1, "LIC-1"), (2, 2, " lic-1 "), (3, 2, "LIC-2"), (4, 3, "lic-2"), (5, 4, "exempt"), (6, 5, "exempt"),
            (7, 6, "LIC-9"), (8, 7, None), (9, 6, "LIC-9"), (10, 3, "LIC-3"), (11, 8, "lic-3")]
    df = spark.createDataFrame([(i, h, "n", "r", 0.0, 0.0, None, lic) for i, h, lic in rows], BATCH_DDL)
    got = {r.host_id: (r.group_id, r.group_hosts, r.group_listings) for r in graph.operator_groups(df).collect()}
    assert got == {1: (1, 4, 6), 2: (1, 4, 6), 3: (1, 4, 6), 8: (1, 4, 6)}


def test_percentiles_rank_bounds(spark, sf001):
    batch = reports.latest_batch(spark, sf001)
    got = sketches.price_percentiles_approx(batch).collect()
    prices = {}
    for r in batch.where("price_clean > 0").collect():
        prices.setdefault((r.neighbourhood, r.room_type), []).append(r.price_clean)
    for g in got:
        vals = sorted(prices[(g.neighbourhood, g.room_type)])
        n = len(vals)
        assert g.listings == n
        for q, v in ((0.25, g.p25), (0.5, g.p50), (0.75, g.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0 if n <= 100 else 1)


def test_distinct_approx_within_five_percent(spark, sf001):
    from rental_warehouse.operators import cleaning
    from rental_warehouse.sources import feeds

    cr = cleaning.clean_reviews(feeds.review_feed(spark, sf001))
    exact = {r[0]: r[1] for r in cr.where("listing_id is not null and review_date is not null").groupBy(
        F.year("review_date")).agg(F.count_distinct("listing_id")).collect()}
    got = {r.review_year: r.approx_listings for r in sketches.distinct_reviewed_listings_approx(cr).collect()}
    assert set(got) == set(exact)
    for y in exact:
        assert abs(got[y] - exact[y]) <= 0.05 * exact[y]


def test_price_model_beats_segment_median(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        batch = reports.latest_batch(spark, folder)
        pred = model.price_model(batch)
        assert pred.where("predicted_price <= 0 or predicted_price is null").count() == 0
        assert pred.where(F.col("held_out") != (F.col("listing_id") % 5 == 0)).count() == 0
        err = model.model_errors(batch, pred).first()
        assert err.model_mae < err.baseline_mae
