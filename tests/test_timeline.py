"""Reviews beside the prices of their day, on rows made up for the test."""

import datetime as dt

from rental_warehouse.operators import facts, timeline


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_counted_reviews_get_the_price_of_their_day(spark):
    d = lambda n: dt.date(2025, 6, n)
    reviews = spark.createDataFrame([(1, d(1), d(2), 2), (1, d(4), d(4), 1), (1, d(4), d(5), 2), (2, d(4), d(4), 1)],
                                    "listing_id bigint, review_date date, load_date date, added bigint")
    prices = spark.createDataFrame([(1, d(2), 10), (1, d(4), None), (1, d(5), 30)], "listing_id bigint, snapshot_date date, price int")
    priced = timeline.price_at_review(reviews, prices)
    assert sorted(map(str, map(tuple, priced.collect()))) == sorted(map(str, [
        *[(1, d(1), None, None)] * 2, *[(1, d(4), d(4), None)] * 3, (2, d(4), None, None)]))
    assert "Aggregate" not in _plan(priced)


def test_reviews_are_dealt_out_before_they_are_counted(spark):
    reviews = spark.createDataFrame([(dt.date(2025, 6, 2), 1, dt.date(2025, 6, 1))] * 3, "load_date date, listing_id bigint, review_date date")
    counts = facts.review_counts(reviews)
    assert [r.rows for r in counts.collect()] == [3]
    assert "RepartitionByExpression" in _plan(counts)
