"""Rows dealt by load date for storage: the same rows, with the wide ones shuffled only once."""

import datetime as dt
import re

from pyspark.sql import functions as F

from rental_warehouse.operators import cleaning, dimensions, facts, scd2

from .fixtures import listings_df, reviews_df

DAYS = [dt.date(2025, 1, d) for d in (1, 2, 3)]


def _listings(spark):
    rows = [dict(load_date=d, row_num=10 * k + copy, id=k if k < 9 else None, host_id=100 + k % 2, host_name=f"Host {i if k % 2 else 0}",
                 name=f"Flat {k}" + (f" v{i}" if k == 5 else ""), latitude=44.0, longitude=20.0, neighbourhood="N", neighbourhood_group="G",
                 room_type="Tent", price=f"${100 + k + copy}", availability_365=10)
            for i, d in enumerate(DAYS) for k in range(1, 10) for copy in range(1 + k % 2) if (k, i) != (3, 1)]
    return listings_df(spark, rows)


def _same(a, b):
    return sorted(map(tuple, a.select(b.columns).collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def _shuffles(df):
    return re.findall(r"Exchange (\w+)", df._jdf.queryExecution().executedPlan().toString())


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan()


def test_last_rows_and_storage_share_a_shuffle(spark):
    listings = _listings(spark)
    dealt = cleaning.dealt_batches(listings)
    assert _same(dealt, cleaning.batches(listings))
    assert _shuffles(dealt) == ["rangepartitioning"]


def test_counted_reviews_are_dealt_by_load(spark):
    reviews = cleaning.clean_reviews(reviews_df(spark, [(d, k % 3, "2024-12-01") for d in DAYS for k in range(7)] + [(DAYS[0], 1, "bad")]))
    dealt = facts.review_counts(reviews, by_load=True)
    assert _same(dealt, facts.review_counts(reviews))
    assert _shuffles(dealt) == ["rangepartitioning"]


def test_number_of_reviews_sets_their_tasks(spark, monkeypatch):
    reviews = cleaning.clean_reviews(reviews_df(spark, [(d, k, "2024-12-01") for d in DAYS for k in range(7)]))
    monkeypatch.setattr(facts, "REVIEWS_PER_TASK", 5)
    dealt = facts.review_counts(reviews, by_load=True, tasks=facts.review_tasks(reviews))
    assert _same(dealt, facts.review_counts(reviews))
    assert dealt.rdd.getNumPartitions() == 5


def test_rows_with_versions_stay_narrow(spark):
    batch = cleaning.batches(_listings(spark))
    versions = [batch.selectExpr(f"{c} AS {key}", "load_date AS effective_at", "1 AS version").distinct()
                for c, key in (("id", "listing_id"), ("host_id", "host_id"))]
    plan = _optimized(facts.dealt_snapshots(facts.snapshot_measures(batch), *versions))
    while plan.nodeName() != "Union":
        plan = plan.children().head()
    assert plan.output().size() == 5  # the key, both versions and all measures together


def test_snapshots_shuffle_measures_once(spark):
    batch = cleaning.batches(_listings(spark))
    histories = [(dimensions.listing_history(batch), ["listing_id"]), (dimensions.host_history(batch), ["host_id"])]
    measures = facts.snapshot_measures(batch)
    dealt = facts.dealt_snapshots(measures, *[scd2.versions_in_force(*h) for h in histories])
    assert _same(dealt, facts.listing_snapshots(measures, *[scd2.events_table(*h) for h in histories]))
    assert dealt.agg(F.max("listing_version"), F.max("host_version")).first() == (3, 3)
    assert _shuffles(dealt)[0] == "rangepartitioning"  # the last one, so rows are stored as they come
