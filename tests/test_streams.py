"""Streams over small files made up for the tests: a stop and a restart change nothing."""

import datetime as dt
import random

import pytest

from rental_warehouse.plans.warehouse import Warehouse, load_summary
from rental_warehouse.session import run_dir
from rental_warehouse.streaming import alerts, loads, reviews

from .fixtures import listings_df, reviews_df

DAYS = [dt.date(2025, 3, 1) + dt.timedelta(days=k) for k in (0, 1, 9, 30, 31, 75)]


def _rows(seed=4):
    rnd = random.Random(seed)
    rows = [(None, d, None) for d in DAYS[:1]]
    for d in DAYS:
        for _ in range(120):
            listing = rnd.choice([1, 2, 3, 4, 5, 6, 7, None])
            age = rnd.randrange(0, 150) if listing in (1, 2) else rnd.randrange(40, 150)
            rows.append((listing, d, str(d - dt.timedelta(days=age)) if rnd.random() < 0.95 else "bad"))
    return [(d, listing, date) for listing, d, date in rows]


def _drop(spark, rows, folder, days, frame=reviews_df):
    for d in days:
        frame(spark, [r for r in rows if r[0] == d]).repartition(2).write.parquet(f"{folder}/{d}")


def _expected_alerts(rows):
    known, found = {}, {}
    for d in DAYS:
        for load, listing, date in rows:
            if load == d and listing is not None and date not in (None, "bad"):
                known.setdefault(listing, set()).add(dt.date.fromisoformat(date))
        for listing, dates in known.items():
            last = max(dates)
            busy = sum(last - dt.timedelta(days=89) <= x for x in dates)
            if last <= d - dt.timedelta(days=30) and busy >= 5:
                found.setdefault((listing, last), (d, busy))
    return {(listing, last, *rest) for (listing, last), rest in found.items()}


@pytest.mark.parametrize("stops", [[], [1, 4]], ids=["at once", "with stops"])
def test_quiet_listing_alerts(spark, stops):
    root, rows = run_dir(spark, "test-alerts"), _rows()
    for start, end in zip([0, *stops], [*stops, len(DAYS)]):
        _drop(spark, rows, f"{root}/drop", DAYS[start:end])
        got = alerts.run_quiet_listing_alerts(spark, f"{root}/drop", f"{root}/state")
    want = _expected_alerts(rows)
    assert len(want) > 5 and {d for _, _, d, _ in want} > {DAYS[-1]}
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_review_streams_over_folders(spark):
    root, rows = run_dir(spark, "test-reviews"), _rows(5)
    _drop(spark, rows, f"{root}/drop", DAYS[:3])
    reviews.run_dedup(spark, f"{root}/drop", f"{root}/pairs", late_after_days=10_000)
    _drop(spark, rows, f"{root}/drop", DAYS[3:])
    pairs = reviews.run_dedup(spark, f"{root}/drop", f"{root}/pairs", late_after_days=10_000)
    counts = reviews.run_daily_counts(spark, f"{root}/drop", f"{root}/counts", late_after_days=10_000)
    first, per_day = {}, {}
    for load, listing, date in rows:
        if date not in (None, "bad"):
            per_day[dt.date.fromisoformat(date)] = per_day.get(dt.date.fromisoformat(date), 0) + 1
            if listing is not None:
                first.setdefault((listing, dt.date.fromisoformat(date)), load)
    assert {(r.listing_id, r.review_date): r.first_load_date for r in pairs.collect()} == first
    assert {r.review_date: r.reviews for r in counts.collect()} == per_day


def test_incremental_load(spark):
    root, days = run_dir(spark, "test-incremental"), DAYS[:3]
    listings = [dict(load_date=d, row_num=k, id=k, host_id=1, name=f"Flat {k} {d if k == 2 else ''}", room_type="Tent") for d in days for k in (1, 2)]
    warehouse = Warehouse(spark, f"{root}/warehouse")

    def arrive(arriving):
        for d in arriving:
            listings_df(spark, [r for r in listings if r["load_date"] == d]).write.parquet(f"{root}/listings/{d}")
        loads.run_incremental_load(spark, f"{root}/listings", f"{root}/reviews", warehouse, f"{root}/checkpoint")

    reviews_df(spark, [(days[2], 1, "2025-01-01")]).write.parquet(f"{root}/reviews/{days[2]}")  # the other days have no review files
    arrive([days[1]])
    arrive([days[0], days[2]])  # the first comes too late
    got = {r.load_date: tuple(r)[1:] for r in load_summary(warehouse).collect()}
    assert got == {days[1]: (2, 0, 2, 1, 1), days[2]: (2, 1, 1, 0, 0)}
    assert spark.read.parquet(warehouse.store.path("rejected_loads")).first().load_date == days[0]
