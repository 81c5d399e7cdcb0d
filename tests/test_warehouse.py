"""The daily load: day-by-day loading equals the one-pass backfill; reruns change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rental_warehouse.operators import cleaning
from rental_warehouse.plans.warehouse import TABLES, Warehouse
from rental_warehouse.session import run_dir

from .fixtures import listings_df, reviews_df

DAYS = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)]


def _feeds(spark):
    rows, n = [], 0
    for i, d in enumerate(DAYS):
        for k in range(1, 9):
            if k == 3 and i == 1:
                continue  # absent for a day, stays current
            n += 1
            rows.append(dict(load_date=d, row_num=n, id=k, host_id=100 + k % 3,
                             host_name="Ann" if (k % 3 or i == 0) else "Anne",
                             name=f"Flat {k}" + (" v2" if k == 5 and i == 2 else ""),
                             latitude=44.0 + k / 100 + (1e-10 if k == 4 else 0) * i, longitude=20.0,
                             neighbourhood="Old" if (k == 6 and i < 2) else "New", neighbourhood_group="G",
                             room_type="Private room", price=f"${100 + k + i}.00", availability_365=100,
                             last_review="2024-12-30"))
    rows.append(dict(load_date=DAYS[2], row_num=99, id=8, host_id=108, name="later copy", price="$1.00"))
    lf = listings_df(spark, rows)
    rf = reviews_df(spark, [(DAYS[0], 1, "2024-12-01"), (DAYS[0], 1, "2024-12-01"), (DAYS[1], 1, "2024-12-01"),
                            (DAYS[1], 2, "2024-12-02"), (DAYS[2], 2, "2024-12-02"), (DAYS[2], 2, "2024-12-02"),
                            (DAYS[2], 99, "2024-12-03"), (DAYS[0], 3, "bad"), (DAYS[1], 3, "2025-01-01")])
    return lf, rf


def _snapshot(wh):
    last = wh.store.last_commit()
    return {t: sorted(map(tuple, wh.table(t, last[1]).collect())) for t in TABLES if not t.startswith("staging")}


@pytest.fixture(scope="module")
def loaded(spark):
    lf, rf = _feeds(spark)
    daily = Warehouse(spark, run_dir(spark, "test-wh"))
    for d in DAYS:
        day = F.col("load_date") == F.lit(d)
        daily.load(lf.where(day), rf.where(day), d)
    return lf, rf, daily


def test_daily_equals_backfill(spark, loaded):
    lf, rf, daily = loaded
    bulk = Warehouse(spark, run_dir(spark, "test-wh"))
    bulk.load_all(lf, rf)
    a, b = _snapshot(daily), _snapshot(bulk)
    for t in a:
        assert a[t] == b[t], t


def test_expected_history(spark, loaded):
    _, _, wh = loaded
    hosts = {(r.host_id, r.version): r for r in wh.dimension("dim_host").collect()}
    assert hosts[(100, 1)].host_name == "Ann" and hosts[(100, 2)].host_name == "Anne"
    assert hosts[(100, 1)].effective_to == hosts[(100, 2)].effective_from == dt.datetime(2025, 1, 2)
    listings = wh.dimension("dim_listing")
    assert listings.where("listing_id = 4").count() == 1  # moved by 1e-10 only
    assert listings.where("listing_id = 5").count() == 2  # renamed on day 3
    assert listings.where("listing_id = 3 and is_current").count() == 1  # absent one day, still current
    nb = {(r.neighbourhood, r.is_current) for r in wh.dimension("dim_neighbourhood").collect()}
    assert ("Old", True) in nb and ("New", True) in nb
    snaps = wh.snapshots()
    assert snaps.where("listing_id = 3 and load_date = '2025-01-02'").count() == 0
    assert snaps.where("listing_id = 8 and load_date = '2025-01-03'").first().price == 1  # later row wins
    reviews = wh.review_facts()
    assert reviews.where("listing_id = 1").count() == 2  # resent pair stored once per copy
    assert reviews.where("listing_id = 2").count() == 2  # the later load carried two
    assert reviews.where("listing_id = 99").count() == 0  # unknown listing
    dates = wh.dimension("dim_date")
    assert dates.where("full_date = '2024-12-01'").count() == 1


def test_rerun_changes_nothing(spark, loaded):
    lf, rf, wh = loaded
    before = _snapshot(wh)
    day = F.col("load_date") == F.lit(DAYS[-1])
    wh.load(lf.where(day), rf.where(day), DAYS[-1])
    assert _snapshot(wh) == before


def test_older_load_rejected(spark, loaded):
    lf, rf, wh = loaded
    day = F.col("load_date") == F.lit(DAYS[0])
    with pytest.raises(ValueError):
        wh.load(lf.where(day), rf.where(day), DAYS[0])


def test_partial_rerun_replaces_only_its_listings(spark, loaded):
    from rental_warehouse.operators import cleaning

    lf, rf, wh = loaded
    d = DAYS[-1]
    day = F.col("load_date") == F.lit(d)
    before = {r.listing_id: r for r in wh.snapshots().where(day).collect()}
    older = sorted(map(tuple, wh.snapshots().where(~day).collect()))
    versions = wh.dimension("dim_listing").count()
    corrected = cleaning.batches(lf.where(day)).where(F.col("id") % 2 == 0).withColumn(
        "price_clean", (F.col("price_clean") + 1).cast("decimal(12,2)"))
    for _ in range(2):
        wh.load(lf.where(day), rf.where(day), d, staged_listings=corrected)
        after = {r.listing_id: r for r in wh.snapshots().where(day).collect()}
        assert set(after) == set(before)
        for k, r in after.items():
            assert r.price == (before[k].price + 1 if k % 2 == 0 else before[k].price)
        assert sorted(map(tuple, wh.snapshots().where(~day).collect())) == older
        assert wh.dimension("dim_listing").count() == versions


def test_corrected_rerun_leaves_nothing_of_the_first_run(spark):
    lf, rf = _feeds(spark)
    wh = Warehouse(spark, run_dir(spark, "test-wh"))
    for d in DAYS:
        day = F.col("load_date") == F.lit(d)
        wh.load(lf.where(day), rf.where(day), d)
    before = _snapshot(wh)
    day = F.col("load_date") == F.lit(DAYS[-1])
    renamed = lf.where(day).withColumn("host_name", F.lit("mistake"))
    wh.load(renamed, rf.where(day).limit(0), DAYS[-1])
    assert wh.review_facts().where(day).count() == 0
    assert wh.dimension("dim_host").where("host_name = 'mistake'").count() > 0
    wh.load(lf.where(day), rf.where(day), DAYS[-1])  # the right names again: no extra versions
    assert _snapshot(wh) == before
    wh.load(lf.where(day), rf.where(day), DAYS[-1],
            staged_listings=cleaning.batches(lf.where(day)).where("id % 2 = 0").withColumn("host_name", F.lit("part")))
    assert {t: rows for t, rows in _snapshot(wh).items() if t.startswith("dim")} == {t: rows for t, rows in before.items() if t.startswith("dim")}


def test_unfinished_load_stays_invisible(spark, loaded):
    _, _, wh = loaded
    before = _snapshot(wh)
    extra = wh.snapshots().where(F.col("load_date") == F.lit(DAYS[-1])).withColumn("price", F.lit(0).cast("decimal(12,2)"))
    wh.store.add_loads("fact_listing_snapshots", extra, "never-committed")
    assert _snapshot(wh) == before


def test_earlier_generations_and_closed_versions(spark):
    lf, rf = _feeds(spark)
    wh = Warehouse(spark, run_dir(spark, "test-wh"))
    seen = {}
    for d in DAYS:
        day = F.col("load_date") == F.lit(d)
        generation = wh.load(lf.where(day), rf.where(day), d)
        seen[generation] = _snapshot(wh)
    for generation, tables in seen.items():
        for name in ("dim_host", "dim_listing"):
            assert sorted(map(tuple, wh.dimension(name, generation).collect())) == tables[name]
    # A load stores the versions that it opens or closes, no others.
    stored = spark.read.parquet(wh.store.path("dim_listing"))
    assert {str(r[0]): r[1] for r in stored.groupBy("load_date").count().collect()} == {"2025-01-01": 8, "2025-01-03": 4}
    staged = spark.sparkContext._jvm.java.io.File(f"{wh.store.root}/_stage").list()
    assert len(staged) == 0
