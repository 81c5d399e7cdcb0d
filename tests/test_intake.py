"""Row accounting, column profiles and cohorts on hand-built loads with expected values worked out by hand."""

import datetime as dt
import math

from rental_warehouse.operators import activity, cleaning, facts, intake

from .fixtures import listings_df, reviews_df

D1, D2, D3 = (dt.date(2025, 1, d) for d in (1, 2, 3))


def test_every_row_is_accounted_for(spark):
    feed = listings_df(spark, [
        dict(load_date=D1, row_num=1, id=1), dict(load_date=D1, row_num=2, id=1), dict(load_date=D1, row_num=3, id=None),
        dict(load_date=D2, row_num=1, id=2, host_id=None), dict(load_date=D2, row_num=2, id=3)])
    reviews = cleaning.clean_reviews(reviews_df(spark, [
        (D1, 1, "2024-12-01"), (D1, 1, "2024-12-01"), (D1, 3, "2024-12-01"), (D1, None, "2024-12-01"), (D1, 3, "soon"),
        (D2, 1, "2024-12-01"), (D2, 3, "2024-12-01"), (D3, 2, "2024-12-01"), (D3, None, None)]))
    batches = cleaning.batches(feed)
    got = intake.load_row_accounting(feed, reviews, batches, facts.review_fact(reviews, batches)).collect()
    assert {r.load_date: tuple(r)[1:] for r in got} == {
        D1: (3, 1, 1, 1, 5, 2, 0, 1, 2), D2: (2, 1, 0, 1, 2, 1, 1, 0, 0), D3: (0, 0, 0, 0, 2, 0, 0, 1, 1)}


def test_column_profile(spark):
    feed = listings_df(spark, [
        dict(load_date=D1, name="  \t", latitude=0.0), dict(load_date=D1, name="a", latitude=-0.0),
        dict(load_date=D1, name="A ", latitude=math.nan), dict(load_date=D1, name="a", latitude=None), dict(load_date=D3, name=None, latitude=1.5)])
    got = {(r.load_date, r.column_name): tuple(r)[2:] for r in intake.feed_profile(feed).collect()}
    assert len(got) == 2 * 18
    assert got[D1, "name"] == (4, 1, 0.25, None, 2) and got[D3, "name"] == (1, 1, 1.0, 0.25, 0)
    assert got[D1, "latitude"] == (4, 2, 0.5, None, 1) and got[D3, "latitude"] == (1, 0, 0.0, 0.5, 1)


def test_cohorts_may_pause(spark):
    days = [(1, 2020), (1, 2020), (1, 2022), (2, 2020), (2, 2021), (3, 2022)]
    stored = spark.createDataFrame([(i, dt.date(y, 5, 1)) for i, y in days], "listing_id bigint, review_date date")
    assert sorted(map(tuple, activity.listing_cohort_retention(stored).collect())) == [
        (2020, 2020, 2, 2, 1.0), (2020, 2021, 2, 1, 0.5), (2020, 2022, 2, 1, 0.5), (2022, 2022, 1, 1, 1.0)]
