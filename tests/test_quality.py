"""Quality checks on a hand-built load with repeated, orphan and incomplete rows."""

import datetime as dt

from pyspark.sql import functions as F

from rental_warehouse.operators import cleaning, facts, quality

from .fixtures import D1, listings_df, reviews_df

D, E = "2024-03-01", "2024-03-02"


def _feeds(spark):
    lf = listings_df(spark, [dict(row_num=1, id=1), dict(row_num=2, id=1), dict(row_num=3, id=2),
                             dict(row_num=4, id=None)])
    rf = reviews_df(spark, [(D1, 1, D), (D1, 1, D), (D1, 9, D), (D1, 9, E), (D1, None, D), (D1, 2, None)])
    return lf, rf


def test_counts(spark):
    lf, rf = _feeds(spark)
    u = quality.listings_unique_id(lf).first()
    assert (u.total_rows, u.distinct_id, u["pass"]) == (4, 2, False)
    r = quality.reviews_unique_listing_date(rf).first()
    assert (r.total_rows, r.distinct_pairs, r["pass"]) == (6, 5, False)
    assert quality.reviews_completeness(rf).first().incomplete_count == 2
    assert quality.referential_integrity(rf, lf).first().orphan_listing_id_count == 1
    assert quality.valid_reviews(rf, lf).first().valid_reviews == 4
    assert quality.listings_completeness(lf).first().incomplete_count == 1


def test_range_bounds_inclusive_and_nulls_pass(spark):
    lf = listings_df(spark, [
        dict(row_num=1, price="100000", latitude=90.0, longitude=-180.0, availability_365=365),
        dict(row_num=2, price="100000.01"),
        dict(row_num=3, latitude=90.000001),
        dict(row_num=4, availability_365=-1),
        dict(row_num=5, price="ask", latitude=None, availability_365=None),
        dict(row_num=6, price="-1", latitude=95.0, availability_365=400),
    ])
    assert quality.listings_range(lf).first().violations == 4
    reasons = {r.row_num: r.reasons for r in quality.quarantine_rows(lf).collect()}
    assert reasons[5] == ["price_unparseable"]
    assert reasons[6] == ["price_out_of_range", "latitude_out_of_range", "availability_out_of_range"]
    assert 1 not in reasons


def test_dq_history_loads_missing_from_one_feed(spark):
    lf = listings_df(spark, [dict(row_num=1, id=1)])
    rf = reviews_df(spark, [(dt.date(2025, 1, 2), 1, D)])
    rows = {r.load_date: r for r in quality.dq_history(lf, rf).collect()}
    assert rows[D1].total_reviews == 0 and rows[D1].overall_pass
    assert rows[dt.date(2025, 1, 2)].total_listings == 0
    assert rows[dt.date(2025, 1, 2)].orphan_listing_ids == 1 and not rows[dt.date(2025, 1, 2)].overall_pass


def test_report_from_counted_reviews(spark):
    lf = listings_df(spark, [dict(id=1), dict(id=2, row_num=2), dict(id=2, row_num=3)])
    rf = reviews_df(spark, [(D1, i, d) for i, d in [
        (1, "2024-01-01"), (1, "2024-01-01"), (2, " 2024-01-01"), (9, "2024-01-02"), (None, "2024-01-01"), (None, None), (1, "bad"), (1, "worse")]])
    counted = facts.review_counts(cleaning.clean_reviews(rf)).withColumn("date", F.col("review_date"))
    assert quality.dq_reports(lf, counted).collect() == quality.dq_reports(lf, rf).collect()
