"""Loads added late or taken back give what loading in order gives; erased names are gone for good."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rental_warehouse.operators import facts
from rental_warehouse.operators.compare import difference_totals, row_differences
from rental_warehouse.plans import repairs
from rental_warehouse.plans.warehouse import Warehouse, load_summary
from rental_warehouse.session import run_dir

from .fixtures import listings_df, reviews_df

DAYS = [dt.date(2025, 1, d) for d in range(1, 7)]


def _random_feeds(spark):
    """Listings that come, go, move a little, change hosts and names; reviews sent again, and before their listing."""
    rnd = random.Random(11)
    listings, reviews, n = [], [], 0
    for d in DAYS:
        for k in range(1, 25):
            if rnd.random() < 0.4:
                continue
            n += 1
            host = rnd.choice([1, 2, 3, 4])
            listings.append(dict(
                load_date=d, row_num=n, id=k, host_id=host, host_name=rnd.choice(["Ann", "Bea", None]), name=rnd.choice(["Flat", "Loft", ""]),
                latitude=44.0 + rnd.choice([0, 6e-10, 1.2e-9]), longitude=20.0, neighbourhood=rnd.choice(["A", "B", None]), neighbourhood_group="G",
                room_type=rnd.choice(["Private room", "Tent", None]), price=f"${100 + n}", availability_365=100,
                last_review=str(dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randrange(2000)))))
        for _ in range(60):
            reviews.append((d, rnd.randrange(1, 27), rnd.choice(["2024-12-01", "2024-12-02", "2024-11-05", "bad"])))
    return listings_df(spark, listings).cache(), reviews_df(spark, reviews).cache()


@pytest.fixture(scope="module")
def feeds(spark):
    return _random_feeds(spark)


def _warehouse(spark, feeds, days):
    warehouse = Warehouse(spark, run_dir(spark, "test-repairs"))
    warehouse.load_all(*[df.where(F.col("load_date").isin(days)) for df in feeds])
    return warehouse


def _day(feeds, d):
    return [df.where(F.col("load_date") == F.lit(d)) for df in feeds]


def _tables(warehouse):
    return {t: sorted(map(tuple, warehouse.table(t).collect()), key=str) for t in repairs.HISTORY_TABLES}


@pytest.fixture(scope="module")
def in_order(spark, feeds):
    return _tables(_warehouse(spark, feeds, DAYS))


@pytest.mark.parametrize("missed", [DAYS[0], DAYS[2]], ids=["first", "middle"])
def test_missed_load_takes_its_place(spark, feeds, in_order, missed):
    warehouse = _warehouse(spark, feeds, [d for d in DAYS if d != missed])
    for _ in range(2):  # the second time changes nothing
        warehouse.add_missed_load(*_day(feeds, missed), missed)
        got = _tables(warehouse)
        for t, rows in in_order.items():
            assert got[t] == rows, t


def test_withdrawn_loads_leave_nothing(spark, feeds, in_order):
    gone = [DAYS[2], DAYS[5]]
    warehouse = _warehouse(spark, feeds, DAYS)
    for d in [*gone, gone[0], dt.date(2030, 1, 1)]:  # a second time, and a date never loaded
        warehouse.withdraw_load(d)
    assert _tables(warehouse) == _tables(_warehouse(spark, feeds, [d for d in DAYS if d not in gone]))
    for d in reversed(gone):
        warehouse.add_missed_load(*_day(feeds, d), d)
    assert _tables(warehouse) == in_order


def test_reviews_dealt_to_many_tasks_give_the_same(spark, feeds, in_order, monkeypatch):
    monkeypatch.setattr(facts, "REVIEWS_PER_TASK", 10)
    warehouse = _warehouse(spark, feeds, [d for d in DAYS if d != DAYS[1]])
    warehouse.add_missed_load(*_day(feeds, DAYS[1]), DAYS[1])
    assert _tables(warehouse) == in_order


def test_changes_of_a_missed_load_add_up(spark, feeds, in_order):
    warehouse = _warehouse(spark, feeds, [d for d in DAYS if d != DAYS[2]])
    before, held = _tables(warehouse), warehouse.store.last_commit()[1]
    warehouse.add_missed_load(*_day(feeds, DAYS[2]), DAYS[2])
    changes = {r.table_name: r for r in repairs.table_changes(warehouse, held, DAYS[2]).collect()}
    for t, rows in in_order.items():
        kept = list(before[t])
        added = [r for r in rows if not (r in kept and kept.remove(r) is None)]
        assert tuple(changes[t])[1:] == (len(before[t]), len(rows), len(kept), len(added)), t


def _stored_names(spark, warehouse):
    names = set()
    for table in ("dim_host", "delivered_listings", "staging_listings"):
        for r in spark.read.parquet(warehouse.store.path(table)).select("host_id", "host_name").distinct().collect():
            names.add(tuple(r))
    return names


def test_erased_names_stay_away(spark, feeds, in_order):
    warehouse = _warehouse(spark, feeds, [d for d in DAYS if d not in (DAYS[2], DAYS[5])])
    warehouse.load(*_day(feeds, DAYS[5]), DAYS[5])
    warehouse.load(*_day(feeds, DAYS[5]), DAYS[5])  # an older stored copy of the newest load
    assert {(1, "Ann"), (2, "Ann")} <= _stored_names(spark, warehouse)
    before = _tables(warehouse)
    want = before | {"dim_host": sorted([(h, v, None if h == 1 else name, *rest) for h, v, name, *rest in before["dim_host"]], key=str)}
    for _ in range(2):
        warehouse.erase_host_names(spark.createDataFrame([(1,), (1,), (999,), (None,)], "host_id bigint"))
        assert _tables(warehouse) == want
    warehouse.load(*_day(feeds, DAYS[5]), DAYS[5])
    assert _tables(warehouse) == want
    warehouse.add_missed_load(*_day(feeds, DAYS[2]), DAYS[2])
    assert {h for h, name in _stored_names(spark, warehouse) if name} == {2, 3, 4}
    others = [r for r in in_order["dim_host"] if r[0] != 1]
    assert [r for r in _tables(warehouse)["dim_host"] if r[0] != 1] == others


def test_summary_of_an_earlier_commit(spark, feeds):
    warehouse = _warehouse(spark, feeds, DAYS)
    before, held = {r.load_date: r for r in load_summary(warehouse).collect()}, warehouse.store.last_commit()[1]
    warehouse.withdraw_load(DAYS[3])
    assert {r.load_date: r for r in load_summary(warehouse, held).collect()} == before
    after = {r.load_date: r for r in load_summary(warehouse).collect()}
    for name in ("dim_host", "dim_listing"):  # counted without shuffling the versions
        opened, held = [df.select("version", "effective_from") for df in (warehouse.opened_versions(name), warehouse.dimension(name))]
        assert difference_totals(opened, held).collect() == [(0, 0)]
        assert "Exchange" not in opened._jdf.queryExecution().executedPlan().toString()
    assert DAYS[3] not in after and all(after[d] == before[d] for d in DAYS[:3])


def test_row_differences(spark):
    nan = float("nan")
    schema = "a int, b string, c double"
    before = spark.createDataFrame([(1, "x", 1.0), (1, "x", 1.0), (2, None, nan), (3, "", 0.0)], schema)
    after = spark.createDataFrame([(1, "x", 1.0), (2, None, nan), (3, None, 0.0), (3, None, 0.0)], schema)
    assert sorted(map(tuple, row_differences(before, after).collect()), key=str) == [
        (1, "x", 1.0, 2, 1), (3, "", 0.0, 1, 0), (3, None, 0.0, 0, 2)]
    assert difference_totals(before, after).collect() == [(2, 2)]
    assert difference_totals(before, before).collect() == [(0, 0)]
